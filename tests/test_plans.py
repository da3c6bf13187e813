"""Physical plans: pruned nested reads, pushed filters, no Python in the batch alert and journey plans."""

from __future__ import annotations

import os

import pytest

from fleetpulse.plans import alerts, journeys, stored


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_journey_scan_reads_only_driving_fields(spark, small_tables):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = _plan(journeys.journeys(spark, small_tables))
    schemas = [part.split("ReadSchema: ")[1].split("\n")[0] for part in plan.split("FileScan")[1:]
               if "ReadSchema: " in part]
    assert schemas
    assert all("deviceId" in schema and "coordinate" in schema for schema in schemas)
    for schema in schemas:
        for unused in ("version", "device:", "manufacturer", "satellites", "engine", "handBrake",
                       "throttle", "altitude"):
            assert unused not in schema, (unused, schema)


def test_lookup_filter_reaches_the_scan(spark, small_tables):
    plan = _plan(stored.journeys_by_device(spark, small_tables, 7777000000000000001))
    assert "PushedFilters: [IsNotNull(device_id), EqualTo(device_id,7777000000000000001)]" in plan


def test_batch_alerts_and_journeys_stay_in_the_jvm(spark, small_tables):
    for df in (journeys.journeys(spark, small_tables), alerts.fuel_theft_events(spark, small_tables),
               alerts.throttle_events(spark, small_tables)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_throttle_alerts_need_no_shuffle(spark, small_tables):
    assert "Exchange" not in _plan(alerts.throttle_events(spark, small_tables))


def test_one_vehicle_is_spread_over_many_tasks(spark):
    from pyspark.sql import functions as F

    from fleetpulse.operators import alerts as A
    from fleetpulse.operators import journeys as J
    from tests.conftest import frame, frames_df

    # One made-up vehicle reporting every 20 minutes for 20 days.
    rows = [frame(i, 42, 1200 * i, ignition=(i // 3) % 2 == 0, fuel_level=90 - i % 7)
            for i in range(20 * 72)]
    frames = frames_df(spark, rows)
    # Tiny test data would otherwise be merged into one task by adaptive execution.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        annotated = J.run_frames(frames).select(F.spark_partition_id().alias("p"))
        assert annotated.distinct().count() > 3
        scored = A.fuel_theft_alerts(A.fuel_readings(frames), min_drop=0)
        assert scored.select(F.spark_partition_id()).distinct().count() > 3
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
