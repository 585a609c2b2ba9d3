"""Number checks, number printing, JSON quoting, and decoding of node messages."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from fencepost.functions.records import NODE_FIELDS, decode, encode_value, quarantine, render_line, with_status
from fencepost.functions.text import decimal_or_null, json_string, shortest_double_text


def _json_reference(text: str) -> str:
    # Outer quotes; backslash and quote escaped; control and non-ASCII as \uXXXX per UTF-16 unit.
    out = ['"']
    for ch in text:
        if ch == "\\":
            out.append("\\\\")
        elif ch == '"':
            out.append('\\"')
        elif 0x20 <= ord(ch) <= 0x7E:
            out.append(ch)
        else:
            units = ch.encode("utf-16-be")
            for i in range(0, len(units), 2):
                out.append("\\u%04x" % int.from_bytes(units[i : i + 2], "big"))
    out.append('"')
    return "".join(out)


def _plain_repr(x: float) -> str:
    # Python's shortest round-trip digits, written without an exponent.
    r = repr(x)
    if "e" not in r:
        return r
    digits, exp = r.split("e")
    sign = "-" if digits.startswith("-") else ""
    digits = digits.lstrip("-")
    whole, _, frac = digits.partition(".")
    frac = frac.rstrip("0") if frac != "0" else ""
    mant = whole + frac
    e = int(exp) - len(whole) + 1
    point = len(whole) - 1 + int(exp) + 1
    if point <= 0:
        return sign + "0." + "0" * (-point) + mant
    if point >= len(mant):
        return sign + mant + "0" * (point - len(mant)) + ".0"
    del e
    return sign + mant[:point] + "." + mant[point:]


def test_shortest_double_text_matches_python(spark):
    random.seed(7)
    values = [41.8, -87.597995, 42.0, 0.0, -0.0, 1e-4, 1.5e-7, 1e7, 12345678.9, -3.25e12, 0.001, 999.0]
    values += [random.uniform(-180, 180) for _ in range(300)]
    values += [random.uniform(-1, 1) * 10 ** random.randint(-9, 12) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for row in df.select("x", shortest_double_text("x").alias("s")).collect():
        assert row.s == _plain_repr(row.x), (row.x, row.s)
        assert float(row.s) == row.x or (math.isnan(row.x) and row.s == "NaN")


def test_json_string_matches_reference(spark):
    # Made-up cell texts covering quotes, backslashes, controls, accents and an emoji.
    texts = ['plain text', 'say "hi"', "back\\slash", "tab\tnew\nline", "Straße Ost", "café 😀", "", "\u0001\u007f"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.j for r in df.select(json_string("t").alias("j")).collect()]
    assert got == [_json_reference(t) for t in texts]


def test_decimal_or_null(spark):
    cases = {
        "41.8": 41.8, "-87.5": -87.5, "+3": 3.0, ".5": 0.5, "5.": 5.0, "1e3": 1000.0, "41.80": 41.8,
        "nan": None, "NaN": None, "Infinity": None, "-Infinity": None, "lat": None, "": None, " 4": None,
        "1e999": None, "0x10": None, "1d": None, "41.8\n": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.v for r in df.select("t", decimal_or_null("t").alias("v")).collect()}
    assert got == cases


# Made-up node messages, one change each to a well-formed value.
GOOD = '"00aa00bb00cc,demo,007,1 Test St,41.8,-87.6,unit (S),2020/01/02 00:00:00,nan"'
DECODER_CASES = [
    ("as sent", GOOD, "ok"),
    ("no outer quotes", GOOD.strip('"'), "ok"),
    ("tenth field", GOOD[:-1] + ',extra"', "ok"),
    ("empty ninth field", GOOD.replace(",nan", ","), "ok"),
    ("trailing zero", GOOD.replace("41.8,", "41.80,"), "ok"),
    ("eight fields", GOOD.replace(",nan", ""), "too_few_fields"),
    ("comma in address", GOOD.replace("1 Test St", "1 Test St, Unit 2"), "bad_coordinate"),
    ("lat nan", GOOD.replace("41.8,", "nan,"), "bad_coordinate"),
    ("lat NaN", GOOD.replace("41.8,", "NaN,"), "bad_coordinate"),
    ("lat Infinity", GOOD.replace("41.8,", "Infinity,"), "bad_coordinate"),
    ("lat word", GOOD.replace("41.8,", "lat,"), "bad_coordinate"),
    ("empty", "", "null_or_empty"),
    ("null", None, "null_or_empty"),
]


def _messages(spark, values):
    rows = [("t", 0, i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, value string")


def test_decoder_cases(spark):
    df = _messages(spark, [v for _, v, _ in DECODER_CASES])
    status = {r.offset: r.status for r in with_status(df).collect()}
    assert [status[i] for i in range(len(DECODER_CASES))] == [s for _, _, s in DECODER_CASES]
    ok = {r.offset: r for r in decode(df, keep=["offset"]).collect()}
    bad = {r.offset: r.reason for r in quarantine(df, keep=["offset"]).collect()}
    assert set(ok) | set(bad) == set(range(len(DECODER_CASES))) and not set(ok) & set(bad)
    first = ok[0]
    assert (first.node_id, first.vsn, first.lat, first.lon, first.end_timestamp) == ("00aa00bb00cc", "007", 41.8, -87.6, None)
    for i in ok:
        assert ok[i].asDict() == {**first.asDict(), "offset": i}


def test_render_and_encode_round_trip(spark):
    df = decode(_messages(spark, [GOOD, GOOD.replace("41.8,", "41.80,")]), keep=["offset"])
    lines = [r.line for r in df.select(render_line().alias("line")).orderBy("line").collect()]
    assert lines == [GOOD.strip('"')] * 2
    values = [r.v for r in df.select(encode_value().alias("v")).collect()]
    assert values == [GOOD, GOOD]


def test_encode_keeps_text_and_marks_missing(spark):
    # A made-up registry row with spaces, a comma, a quote and an accent.
    row = ("0007", "p", "0E1", " 1 Main St, Apt 2 ", 42.0, None, 'say "x" café', "2020/01/01 00:00:00", None)
    df = spark.createDataFrame([row], ", ".join(f"{f} {'double' if f in ('lat', 'lon') else 'string'}" for f in NODE_FIELDS))
    value = df.select(encode_value().alias("v")).first().v
    line = "0007,p,0E1, 1 Main St, Apt 2 ,42.0,nan," + 'say "x" café' + ",2020/01/01 00:00:00,nan"
    assert value == _json_reference(line)
    assert F is not None
