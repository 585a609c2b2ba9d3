"""Every job with reference SQL returns exactly the rows of that SQL.

Runs on the smallest tables, on the odd tables (nulls, repeated rows and
keys), and with a tiny sequence bucket so that almost every predecessor
comes from an earlier bucket.
"""

from __future__ import annotations

import pytest
from compare import duck, same_rows

from fencepost.operators.sequence import BUCKET_WIDTH_CONF
from fencepost.plans import messages, messages_sql, readings, readings_sql, registry, registry_sql

PAIRS = [
    (module, sql_module, name[: -len("_SQL")].lower())
    for module, sql_module in [(messages, messages_sql), (registry, registry_sql), (readings, readings_sql)]
    for name in dir(sql_module)
    if name.endswith("_SQL")
]
SEQUENCE_JOBS = {
    "geofence_match_pairs",
    "adjacent_event_pairs",
    "adjacent_event_pairs_by_node",
    "footprint_intersect_prev",
    "footprint_intersect_prev_by_node",
    "footprint_intersect_all_3",
    "footprint_intersect_any_1_of_3",
    "footprint_intersect_any_2_of_3",
    "footprint_overlap_runs",
    "fence_entries_by_node",
    "fence_exits_by_node",
    "node_dwell_in_fence",
    "reporting_gaps_per_node",
    "running_message_count",
    "late_messages_report",
    "offset_gaps_per_partition",
    "node_position_jumps",
    "fence_transitions_hourly",
}


def _check(spark, folder, module, sql_module, name):
    rows = getattr(module, name)(spark, folder).collect()
    ok, msg = same_rows(rows, duck(folder, getattr(sql_module, name.upper() + "_SQL")))
    assert ok, f"{name}: {msg}"


@pytest.mark.parametrize(
    "module,sql_module,name",
    [p for p in PAIRS if p[2] in SEQUENCE_JOBS],
    ids=[p[2] for p in PAIRS if p[2] in SEQUENCE_JOBS],
)
def test_sequences_do_not_depend_on_bucket_width(spark, small, module, sql_module, name):
    spark.conf.set(BUCKET_WIDTH_CONF, "3")
    try:
        _check(spark, small, module, sql_module, name)
    finally:
        spark.conf.unset(BUCKET_WIDTH_CONF)


@pytest.mark.parametrize(
    "module,sql_module,name",
    [
        (readings, readings_sql, "late_readings_per_file"),
        (readings, readings_sql, "readings_located"),
        (messages, messages_sql, "fence_daily_node_counts"),
        (messages, messages_sql, "messages_per_node_hourly"),
        (messages, messages_sql, "node_uptime_daily"),
    ],
)
def test_days_and_hours_do_not_depend_on_the_session_time_zone(spark, small, module, sql_module, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        _check(spark, small, module, sql_module, name)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
