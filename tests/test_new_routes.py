"""New routes and daily ignition time against brute force. All journeys and frames are made up."""

from __future__ import annotations

import random

import numpy as np

from fleetpulse.operators.new_routes import new_route_candidates, outermost
from fleetpulse.operators.summaries import device_day_rollup
from fleetpulse.schemas import JOURNEY_DDL
from tests.conftest import frame, frames_df


def journey(name, device, ends, label):
    return (name, device, None, None, ends[0], ends[1], None, None, ends[2], ends[3], 0, 0, label)


def test_candidates_equal_brute_force(spark):
    draw = random.Random(5)
    rows = []
    for i in range(260):
        base = [48.0 + draw.randrange(3) * 0.0071, -0.0005, 16.0, 47.5 + draw.randrange(2)]
        ends = [b + draw.choice([0, 0.001, 0.002, -0.002, 0.0025, 0.004]) + draw.random() * 4e-7 for b in base]
        if i >= 200:  # chains of journeys, each within reach of the next only
            ends = [40 + i // 20 + 0.0019 * (i % 20), 10.0, 10.0 - 0.0015 * (i % 20), -0.001]
        rows.append(journey(f"j{i:03d}", i % 7, ends, "known" if i in (3, 215) else [None, "", "unknown"][i % 3]))
    lost = [journey("a0", 1, [None, 1.0, 1.0, 1.0], ""), journey("a1", 1, [float("nan"), 1.0, 1.0, 1.0], "")]
    table = spark.createDataFrame(rows + lost, JOURNEY_DDL)
    points = np.array([[round(r[k] * 10**6) for k in (4, 5, 8, 9)] for r in rows])
    part = np.arange(len(rows))
    linked = (np.abs(points[:, None] - points[None]) <= 2000).all(axis=2)
    while True:
        lower = np.where(linked, part[None], len(rows)).min(axis=1)
        if (lower == part).all():
            break
        part = lower
    expected = {}
    for p in set(part.tolist()):
        own = [rows[i] for i in np.flatnonzero(part == p)]
        if len(own) > 1 and all(r[12] != "known" for r in own):
            expected[min(r[0] for r in own)] = (len(own), len({r[1] for r in own}), round(float(np.mean([r[4] for r in own])), 9))
    found = {r.route_id: (r.journeys, r.devices, round(r.start_location_latitude, 9)) for r in new_route_candidates(table).collect()}
    assert found == expected and len(expected) > 3
    assert new_route_candidates(table.limit(0)).collect() == []


def test_some_close_pair_means_some_close_outermost_pair():
    draw = np.random.default_rng(1)
    for _ in range(200):
        a, b = draw.integers(0, 60, (2, 40, 4))
        b[:, 0] += 60
        b[:, 2] -= 60
        for limit in (5, 20, 60):
            def close(x, y):
                return bool((np.abs(x[:, None, [0, 2]] - y[None][:, :, [0, 2]]) <= limit).all(axis=2).any())
            assert close(a, b) == close(outermost(a), outermost(b))


def test_daily_ignition_time_equals_a_walk_over_all_frames(spark):
    draw = random.Random(9)
    rows = []
    for device in range(5):
        at = 0
        for i in range(150):
            at += draw.choice([0, 60, 4000, 30_000, 200_000 if device else 60])
            on = draw.choice([True, True, True, False, None])
            rows.append(frame(draw.choice([i, None]), device, at, ignition=on, located=draw.random() < 0.8))
    rows += rows[::7] + [frame(1, None, 5), frame(2, 1, 0, time_text="soon")]
    day = 86_400
    walk, frames, located = {}, {}, {}
    for device in range(5):
        own = [(r, _seconds(r)) for r in rows if r["attributes"]["deviceId"] == str(device) and r["timestamp"] != "soon"]
        for r, t in own:
            key = (device, t // day)
            frames[key] = frames.get(key, 0) + 1
            located[key] = located.get(key, 0) + (r["gnss"]["coordinate"] is not None)
        known = sorted((t, -1 if r["id"] is None else r["id"], r["ignition"]["status"]) for r, t in own if r["ignition"]["status"] is not None)
        for (a, _, one), (b, _, two) in zip(known, known[1:]):
            while one and two and a < b:
                until = min(b, (a // day + 1) * day)
                walk[device, a // day] = walk.get((device, a // day), 0) + until - a
                a = until
    found = device_day_rollup(frames_df(spark, rows)).collect()
    got = {(r.device_id, (r.day.toordinal() - 719_163)): (r.frames, r.located_frames, r.ignition_on_s) for r in found}
    assert got == {key: (n, located[key], float(walk.get(key, 0))) for key, n in frames.items()}
    assert all(0 <= r.ignition_on_s <= day for r in found)


def _seconds(row) -> int:
    import datetime as dt

    return int(dt.datetime.fromisoformat(row["timestamp"]).timestamp())
