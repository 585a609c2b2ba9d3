"""The command line lists the jobs and runs one into a folder."""

from __future__ import annotations

import os

import pytest
from fencepost.functions.records import decode
from fencepost.plans import messages
from fencepost.sources.topic import positions_from_headers


def test_positions_are_read_from_message_headers(spark):
    headers = "array<struct<key string, value binary>>"
    rows = [(b"a", [("other", b"1"), ("seq", b"12")]), (b"b", []), (b"c", None)]
    got = positions_from_headers(spark.createDataFrame(rows, f"value binary, headers {headers}"))
    assert [tuple(r) for r in got.collect()] == [(12, "a"), (None, "b"), (None, "c")]
