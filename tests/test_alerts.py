"""Heavy-throttle and fuel-theft alerts: scenarios, a step-by-step model, and the DuckDB statement of the expected result."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import alerts as A
from fleetpulse.plans import alerts as plans
from fleetpulse.schemas import FUEL_ALERT_VALUE
from tests.conftest import BASE_EPOCH, frame, frames_df
from tests.expected import assert_matches_sql

DEVICE = 7_000_000_000_000_000_077


def buffer_model(readings):
    """The fuel rule step by step: readings are (seconds, id, level) of one vehicle, in order."""
    buffer, fired = [], []
    for t, rid, level in readings:
        eligible = [i for i, (bt, _, _) in enumerate(buffer) if bt <= t - 300]
        if eligible:
            newest = eligible[-1]
            if buffer[newest][2] - level >= 5:
                fired.append((t, rid))
            buffer = buffer[newest + 1 :]
        buffer.append((t, rid, level))
    return fired


def fuel_events(spark, series, device=DEVICE, **kw):
    rows = [frame(i + 1, device, t, fuel_level=lvl) for i, (t, lvl) in enumerate(series)]
    out = A.fuel_theft_events(frames_df(spark, rows), **kw).collect()
    return sorted(round(r.created.timestamp() - BASE_EPOCH) for r in out)


@pytest.mark.parametrize(
    "series, expected",
    [
        ([(0, 64), (180, 62), (300, 59)], [300]),
        ([(0, 64), (181, 62), (301, 59)], [301]),
        ([(0, 64), (180, 62), (300, 60)], []),
        ([(0, 100), (299, 95)], []),
        ([(0, 100), (60, 99), (120, 98), (180, 97), (240, 96), (300, 95)], [300]),
        ([(0, 100), (60, 99), (120, 98), (180, 97), (240, 96), (300, 96), (360, 96)], []),
        ([(0, 80), (300, 80), (360, 70)], []),
        ([(0, 80), (36000, 75)], [36000]),
    ],
)
def test_fuel_rule_scenarios(spark, series, expected):
    assert fuel_events(spark, series) == expected


def test_null_level_is_skipped(spark):
    rows = [
        frame(1, DEVICE, 0, fuel_level=80),
        frame(2, DEVICE, 200, fuel_level=None, throttle=5),
        frame(3, DEVICE, 300, fuel_level=75),
    ]
    out = A.fuel_theft_events(frames_df(spark, rows)).collect()
    assert [r.value for r in out] == [FUEL_ALERT_VALUE]
    assert out[0].type_id == 2


def test_only_the_drop_device_fires(spark):
    rows = []
    for k, device in enumerate([DEVICE, DEVICE + 1, DEVICE + 2, DEVICE + 3]):
        levels = [64, 60, 59] if k == 0 else [64, 64, 64]
        rows += [frame(10 * k + i, device, t, fuel_level=lvl)
                 for i, (t, lvl) in enumerate(zip([0, 180, 300], levels))]
    out = A.fuel_theft_events(frames_df(spark, rows)).collect()
    assert [(r.device_id, round(r.created.timestamp() - BASE_EPOCH)) for r in out] == [(DEVICE, 300)]


@pytest.mark.parametrize("bucket_seconds", [300, 900, 86_400])
def test_fuel_rule_equals_step_by_step_model(spark, bucket_seconds):
    # Random walks with ties, long gaps and refuels; buckets as short as the gap itself.
    rng = random.Random(7)
    rows, expected = [], []
    for d in range(3):
        t, level, series = 0, 70, []
        for i in range(600):
            t += rng.choice([0, 30, 60, 120, 200, 299, 300, 301, 900, 5000])
            level = max(0, min(100, level + rng.choice([-6, -3, -1, 0, 0, 1, 2, 40 if level < 30 else 0])))
            series.append((t, d * 10_000 + i, level))
        expected += [(d, t, rid) for t, rid in buffer_model(series)]
        rows += [frame(rid, DEVICE + d, t, fuel_level=lvl) for t, rid, lvl in series]
    out = A.fuel_theft_events(frames_df(spark, rows), bucket_seconds=bucket_seconds).collect()
    got = sorted((r.device_id - DEVICE, round(r.created.timestamp() - BASE_EPOCH)) for r in out)
    assert got == sorted((d, t) for d, t, _ in expected)
    assert len(got) > 20


def test_fuel_rule_on_table_equals_model(spark, small_tables):
    frames = spark.read.parquet(f"{small_tables}/telemetry_frames.parquet")
    readings = (
        A.fuel_readings(frames)
        .select("device_id", F.unix_micros("timestamp").alias("t"), "id", "fuel_level")
        .toPandas()
        .sort_values(["device_id", "t", "id"])
    )
    expected = set()
    for device, group in readings.groupby("device_id"):
        series = [(t / 1e6, rid, lvl) for t, rid, lvl in zip(group.t, group.id, group.fuel_level)]
        expected |= {(device, rid) for _, rid in buffer_model(series)}
    out = A.fuel_theft_events(frames)
    got = A.fuel_readings(frames).join(out.select("device_id", F.col("created").alias("timestamp")),
                                       ["device_id", "timestamp"])
    assert {(r.device_id, r.id) for r in got.collect()} == expected


def test_throttle_threshold_and_value(spark):
    rows = [frame(i, DEVICE, 60 * i, throttle=lvl) for i, lvl in enumerate([19, 20, 21, None])]
    out = A.throttle_events(frames_df(spark, rows)).orderBy("created").collect()
    assert [r.value for r in out] == ["20%", "21%"]
    assert {r.type_id for r in out} == {1}


def test_throttle_ids_are_stable_and_repeats_kept(spark):
    rows = [frame(1, DEVICE, 0, throttle=30), frame(1, DEVICE, 0, throttle=30)]
    out = A.throttle_events(frames_df(spark, rows)).collect()
    assert len(out) == 2 and out[0].id == out[1].id


@pytest.mark.parametrize("name", ["throttle_events", "fuel_theft_events"])
def test_matches_expected_sql(spark, small_tables, name):
    df = getattr(plans, name)(spark, small_tables)
    assert_matches_sql(df, small_tables, getattr(plans, f"{name.upper()}_SQL"))
