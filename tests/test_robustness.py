"""Bad values never stop a job, and stores keep every alert exactly once. All values are made up."""

from __future__ import annotations

import os

import pytest
from tests.conftest import frame, frames_df
from pyspark.sql import functions as F

from fleetpulse.functions import parse_iso_utc
from fleetpulse.operators import summaries as S
from fleetpulse.operators.frames import wide_frames
from fleetpulse.operators.journeys import journeys
from fleetpulse.operators.quality import frame_id_conflicts
from fleetpulse.sources.messages import message_problem


def test_time_with_line_break_is_null(spark):
    rows = spark.createDataFrame([("2026-03-05T10:00:03Z\n",), ("2026-03-05T10:00:03Z",)], "t string")
    assert [r[0] is None for r in rows.select(parse_iso_utc("t")).collect()] == [True, False]


def test_frames_that_differ_only_in_the_sign_of_zero_do_not_conflict(spark):
    rows = [frame(1, 7, 0, lat=0.0), frame(1, 7, 0, lat=-0.0), frame(2, 7, 0, lat=0.0), frame(2, 7, 0, lat=None)]
    assert [tuple(r) for r in frame_id_conflicts(frames_df(spark, rows)).collect()] == [(2, 2, 2)]


def test_stops_between_journeys(spark):
    on_off = [(0, True), (60, False), (100, True), (160, True), (200, False), (500, True)]
    rows = frames_df(spark, [frame(i, 5, s, ignition=on) for i, (s, on) in enumerate(on_off)])
    stops = S.vehicle_stops(journeys(rows)).orderBy("stop_start").collect()
    assert [r.duration_s for r in stops] == [100.0, 340.0]


def test_stops_of_journeys_that_start_together_are_never_negative(spark):
    ends = [60, 0]
    rows = [(7, s, s + e, "x", 1.0, 2.0) for s, e in zip((0, 0), ends)]
    columns = "device_id long, s long, e long, end_location_address string, end_location_latitude double, end_location_longitude double"
    found = spark.createDataFrame(rows, columns).withColumns(
        {"start_timestamp": F.timestamp_seconds("s"), "end_timestamp": F.timestamp_seconds("e")})
    assert [r.duration_s for r in S.vehicle_stops(found).collect()] == [0.0]


def test_wide_frames_keep_every_row(spark):
    rows = frames_df(spark, [frame(1, " 7 ", 0), frame(2, "UNREGISTERED", 5, time_text="soon"), frame(3, None, 9)])
    flat = wide_frames(rows)
    assert [r.device_id for r in flat.orderBy("id").collect()] == [7, None, None]
    assert flat.filter(F.col("timestamp").isNull()).count() == 1
    assert flat.columns[-3:] == ["location_address", "location_latitude", "location_longitude"]
    assert "can_fuel_level" in flat.columns
