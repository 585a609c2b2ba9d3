"""Physical plans keep the properties the jobs are designed around."""

from __future__ import annotations

import re

from fencepost.plans import messages, readings, registry


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_fence_box_reaches_the_registry_scan(spark, small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = _plan(registry.registry_nodes_in_fence(spark, small))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(lat,", plan)
    assert re.search(r"PushedFilters: \[.*LessThanOrEqual\(lon,", plan)


def test_scans_read_only_the_columns_they_need(spark, small):
    plan = _plan(readings.records_per_file(spark, small))
    assert "ReadSchema: struct<source_file:string>" in plan
    plan = _plan(messages.running_message_count(spark, small))
    assert "ReadSchema: struct<partition:int,offset:bigint,topic:string>" in plan


def test_flagship_uses_no_window(spark, small):
    plan = _plan(messages.geofence_next_batch(spark, small))
    assert "Window" not in plan
    assert "LeftAnti" in plan


def test_sequence_windows_over_full_data_are_bucketed(spark, small):
    plan = _plan(messages.adjacent_event_pairs(spark, small))
    windows = [line for line in plan.splitlines() if "Window [" in line and "row_number()" in line]
    assert windows and all("_seq_bucket" in line for line in windows)


def test_fence_table_join_is_a_broadcast_on_grid_cells(spark, small):
    plan = _plan(messages.multi_fence_next(spark, small))
    assert re.search(r"BroadcastHashJoin \[cell_lat#\d+L, cell_lon#\d+L\]", plan)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
