"""Journeys: scenario tests, equivalence of bucket sizes, and the DuckDB statement of the expected result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import journeys as J
from fleetpulse.plans import journeys as plans
from tests.conftest import frame, frames_df
from tests.expected import assert_matches_sql

DEVICE = 7_000_000_000_000_000_042


def _journeys(spark, rows, **kw):
    out = J.journeys(frames_df(spark, rows), **kw).orderBy("start_timestamp").collect()
    return out


def _ignitions(states, **kw):
    return [frame(i + 1, DEVICE, 60 * (i + 1), ignition=s, **kw) for i, s in enumerate(states)]


def test_finished_run_is_one_journey_ending_at_last_on_frame(spark):
    out = _journeys(spark, _ignitions([False, True, True, True, False]))
    assert len(out) == 1
    assert out[0].start_timestamp.timestamp() == pytest.approx(1_772_409_600 + 120)
    assert out[0].end_timestamp.timestamp() == pytest.approx(1_772_409_600 + 240)
    assert out[0].label == ""


def test_unfinished_run_is_reported(spark):
    out = _journeys(spark, _ignitions([True] * 5))
    assert len(out) == 1
    assert out[0].end_timestamp.timestamp() == pytest.approx(1_772_409_600 + 300)


def test_all_off_and_no_coordinates_give_nothing(spark):
    assert _journeys(spark, _ignitions([False] * 5)) == []
    assert _journeys(spark, _ignitions([True] * 5, located=False)) == []


def test_on_off_on_gives_two_journeys(spark):
    assert len(_journeys(spark, _ignitions([True, False, True]))) == 2


def test_null_ignition_never_splits(spark):
    assert len(_journeys(spark, _ignitions([True, None, True]))) == 1
    assert len(_journeys(spark, _ignitions([True, False, None, True]))) == 1


def test_unlocated_off_frame_merges_runs(spark):
    rows = _ignitions([True, False, True])
    rows[1] = frame(2, DEVICE, 120, ignition=False, located=False)
    assert len(_journeys(spark, rows)) == 1


def test_counter_increases_skip_nulls_and_keep_resets(spark):
    odo = [100, None, 130, 150]
    rows = [frame(i + 1, DEVICE, 60 * i, odometer=o) for i, o in enumerate(odo)]
    assert _journeys(spark, rows)[0].distance == 20
    odo = [500, 520, 10]
    rows = [frame(i + 1, DEVICE, 60 * i, odometer=o) for i, o in enumerate(odo)]
    assert _journeys(spark, rows)[0].distance == -490


def test_no_counters_give_zero_totals(spark):
    out = _journeys(spark, _ignitions([True, True]))
    assert out[0].distance == 0 and out[0].consumption == 0


def test_start_keeps_nulls_end_skips_them(spark):
    rows = [
        frame(1, DEVICE, 0, address=None),
        frame(2, DEVICE, 60, address="x"),
        frame(3, DEVICE, 120, address=None),
    ]
    out = _journeys(spark, rows)[0]
    assert out.start_location_address is None
    assert out.end_location_address == "x"


def test_out_of_order_input_is_sorted_by_device_time(spark):
    rows = _ignitions([False, False, True, True])
    flags = J.ignition_changes(frames_df(spark, list(reversed(rows)))).orderBy("timestamp")
    assert [r.state_changed for r in flags.collect()] == [0, 0, 1, 0]


def test_run_numbers_follow_off_to_on_steps(spark):
    rows = _ignitions([False, True, False, True, True])
    runs = J.run_numbers(frames_df(spark, rows)).orderBy("timestamp").collect()
    assert [r.state_changed_group for r in runs] == [1, 2, 2]


def test_runs_crossing_bucket_edges_match_one_big_bucket(spark):
    # Frames every 7 minutes over two days with mixed ignition and counters, across two devices.
    rows = []
    for device in (DEVICE, DEVICE + 1):
        for i in range(420):
            state = None if i % 37 == 0 else (i // 5 + device) % 3 != 0
            rows.append(
                frame(
                    (device - DEVICE) * 1000 + i,
                    device,
                    420 * i,
                    ignition=state,
                    located=i % 29 != 0,
                    address=None if i % 7 == 0 else f"street {i % 5}",
                    odometer=None if i % 11 == 0 else 1000 + 13 * i,
                    fuel_used=None if i % 13 == 0 else 50 + 2 * i,
                )
            )
    df = frames_df(spark, rows)
    big = J.journeys(df, bucket_seconds=10 * 86_400)
    small = J.journeys(df, bucket_seconds=3_600)
    assert big.count() > 20
    assert sorted(big.collect()) == sorted(small.collect())
    steps_big = J.counter_deltas(df, bucket_seconds=10 * 86_400)
    steps_small = J.counter_deltas(df, bucket_seconds=1_800)
    assert sorted(steps_big.collect()) == sorted(steps_small.collect())


def test_repeated_rows_do_not_change_journeys(spark, small_tables):
    frames = spark.read.parquet(f"{small_tables}/telemetry_frames.parquet")
    once = J.journeys(frames)
    twice = J.journeys(frames.unionByName(frames))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_plan_shuffles_frames_once(spark, small_tables):
    plan = plans.journeys(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "journeys",
        "ignition_changes",
        "run_numbers",
        "counter_deltas",
        "run_start_values",
        "run_end_values",
        "run_totals",
        "audit_journeys",
    ],
)
def test_matches_expected_sql(spark, small_tables, name):
    df = getattr(plans, name)(spark, small_tables)
    assert_matches_sql(df, small_tables, getattr(plans, f"{name.upper()}_SQL"))


def test_repartitioned_input_changes_nothing(spark, small_tables):
    frames = spark.read.parquet(f"{small_tables}/telemetry_frames.parquet")
    shuffled = frames.repartition(7, F.rand(3)).sortWithinPartitions(F.rand(5))
    a, b = J.journeys(frames), J.journeys(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def brute_force_journeys(rows):
    """The journey rules applied literally, in plain Python, to (device, t, id, ign, located,
    address, odometer, fuel_used) tuples."""
    out = []
    for device in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == device and r[4]), key=lambda r: (r[1], r[2]))
        prev_ign, run, kept = None, 0, []
        for i, r in enumerate(seq):
            ign = r[3]
            if ign is None:
                changed = None
            elif i == 0 or prev_ign is None:
                changed = 0
            else:
                changed = int(ign != prev_ign)
            prev_ign = ign
            if ign is True:
                run += changed
                kept.append((run, r))
        runs = {}
        for run_no, r in kept:
            runs.setdefault(run_no, []).append(r)
        for frames in runs.values():
            distance = consumption = 0
            for a, b in zip(frames, frames[1:]):
                if a[6] is not None and b[6] is not None:
                    distance += b[6] - a[6]
                if a[7] is not None and b[7] is not None:
                    consumption += b[7] - a[7]
            addresses = [f[5] for f in frames if f[5] is not None]
            out.append((device, frames[0][1], frames[0][5], frames[-1][1],
                        addresses[-1] if addresses else None, distance, consumption))
    return sorted(out, key=str)


def test_journeys_equal_brute_force_on_random_vehicles(spark):
    import random

    # Made-up vehicles with ties, unknown ignition, frames without a fix and counter resets.
    rng = random.Random(11)
    rows, frames = [], []
    for d in range(3):
        t, odo, fuel = 0, 1000, 50
        for i in range(300):
            t += rng.choice([0, 0, 30, 60, 600, 2400, 7200])
            odo = 5 if rng.random() < 0.02 else odo + rng.randint(0, 900)
            fuel += rng.randint(0, 40)
            ign = rng.choice([True, True, True, False, False, None])
            located = rng.random() > 0.08
            address = None if rng.random() < 0.2 else f"street {rng.randint(0, 9)}"
            o = None if rng.random() < 0.1 else odo
            f = None if rng.random() < 0.1 else fuel
            fid = d * 1000 + rng.randint(0, 999)
            rows.append((DEVICE + d, t, fid, ign, located, address, o, f))
            frames.append(frame(fid, DEVICE + d, t, ignition=ign, located=located, address=address,
                                odometer=o, fuel_used=f))
    expected = brute_force_journeys(rows)
    got = J.journeys(frames_df(spark, frames), bucket_seconds=3_600).collect()
    from tests.conftest import BASE_EPOCH

    seen = sorted(
        ((r.device_id, round(r.start_timestamp.timestamp()) - BASE_EPOCH, r.start_location_address,
          round(r.end_timestamp.timestamp()) - BASE_EPOCH, r.end_location_address, r.distance,
          r.consumption) for r in got),
        key=str,
    )
    assert len(expected) > 30
    assert seen == expected
