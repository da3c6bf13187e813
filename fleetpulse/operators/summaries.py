"""Per-vehicle and per-day summaries of journeys, alerts and frames.

All of these are aggregations with partial (map-side) combining, so a vehicle with a large share
of the data is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import parse_iso_utc
from fleetpulse.operators.alerts import THROTTLE_THRESHOLD
from fleetpulse.operators.frames import device_id_of, flat_frames, timed_frames


def utc_day(ts: str) -> F.Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def with_latest_journey(events: DataFrame, journey_rows: DataFrame) -> DataFrame:
    """``events`` (``device_id``, ``created`` and more) with ``journey``: the vehicle's last to start by then, if any.

    ``journey`` has ``start``, ``end`` and ``id``. Events and journey starts are ordered within their day only;
    an event before its day's first start gets the latest journey of the days before.
    """
    started = F.struct(F.col("start_timestamp").alias("start"), F.col("end_timestamp").alias("end"), "id")
    starts = journey_rows.select("device_id", F.col("start_timestamp").alias("_at"), started.alias("journey"))
    points = events.select("device_id", F.col("created").alias("_at"), F.struct(*events.columns).alias("_event"))
    both = starts.unionByName(points, allowMissingColumns=True).withColumn("_day", utc_day("_at"))
    by_day = both.groupBy("device_id", "_day").agg(F.max("journey").alias("_latest"))
    earlier_days = Window.partitionBy("device_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = by_day.select("device_id", "_day", F.last("_latest", ignorenulls=True).over(earlier_days).alias("_carried"))
    by_now = F.max("journey").over(Window.partitionBy("device_id", "_day").orderBy("_at"))
    return (
        both.withColumn("_own", by_now)
        .where(F.col("_event").isNotNull())
        .join(carried, ["device_id", "_day"])
        .select("_event.*", F.coalesce("_own", "_carried").alias("journey"))
    )


def throttle_events_per_journey(journey_rows: DataFrame, flat: DataFrame, threshold: int = THROTTLE_THRESHOLD) -> DataFrame:
    """Per finished journey: heavy-throttle alerts of the vehicle within [start, end] and the top level.

    A vehicle's journeys follow one another and share at most an instant. So an alert lies in the journey that
    started last, if at all, and in those that end at the alert's very time.
    """
    finished = journey_rows.where(F.col("end_timestamp").isNotNull())
    heavy = flat.where(F.col("throttle_level") >= threshold)
    alerts = heavy.groupBy("device_id", F.col("timestamp").alias("created")).agg(
        F.count("*").alias("n"), F.max("throttle_level").alias("level")
    )
    placed = with_latest_journey(alerts, finished)
    inside = placed.where(F.col("created") <= F.col("journey.end")).select("device_id", "journey.*", "n", "level")
    ending = finished.select("device_id", F.col("start_timestamp").alias("start"), F.col("end_timestamp").alias("end"), "id")
    touching = (
        ending.join(placed.withColumnRenamed("created", "end"), ["device_id", "end"])
        .where(F.col("journey.id") != F.col("id"))
        .select("device_id", "start", "end", "id", "n", "level")
    )
    none = ending.select("*", F.lit(0).cast("long").alias("n"), F.lit(None).cast("int").alias("level"))
    return (
        inside.unionByName(touching)
        .unionByName(none)
        .groupBy("id", "device_id", F.col("start").alias("start_timestamp"), F.col("end").alias("end_timestamp"))
        .agg(F.sum("n").alias("throttle_events"), F.max("level").cast("int").alias("max_level"))
        .drop("id")
    )


def device_daily_summary(journey_rows: DataFrame, throttle: DataFrame, fuel: DataFrame) -> DataFrame:
    """Per vehicle and UTC day: journeys started, distance, fuel used and alert counts.

    The three inputs are projected onto one shape and unioned, so one aggregation (one shuffle)
    produces the table instead of joining three aggregates.
    """
    zero = F.lit(0).cast("long")
    parts = [
        journey_rows.select(
            "device_id",
            utc_day("start_timestamp").alias("day"),
            F.lit(1).cast("long").alias("journeys"),
            F.col("distance").cast("long").alias("distance_m"),
            F.col("consumption").cast("long").alias("consumption"),
            zero.alias("throttle_events"),
            zero.alias("fuel_events"),
        ),
        throttle.select(
            "device_id",
            utc_day("created").alias("day"),
            zero.alias("journeys"),
            zero.alias("distance_m"),
            zero.alias("consumption"),
            F.lit(1).cast("long").alias("throttle_events"),
            zero.alias("fuel_events"),
        ),
        fuel.select(
            "device_id",
            utc_day("created").alias("day"),
            zero.alias("journeys"),
            zero.alias("distance_m"),
            zero.alias("consumption"),
            zero.alias("throttle_events"),
            F.lit(1).cast("long").alias("fuel_events"),
        ),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.groupBy("device_id", "day").agg(
        *[
            F.coalesce(F.sum(c), zero).cast("long").alias(c)
            for c in ["journeys", "distance_m", "consumption", "throttle_events", "fuel_events"]
        ]
    )


def journey_fuel_efficiency(journey_rows: DataFrame) -> DataFrame:
    """Per vehicle: journeys, total distance and fuel used, and fuel used per 100 km."""
    totals = journey_rows.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("journeys"),
        F.sum("distance").cast("long").alias("distance_m"),
        F.sum("consumption").cast("long").alias("consumption"),
    )
    return totals.withColumn(
        "per_100km",
        F.when(
            F.col("distance_m") > 0,
            F.col("consumption").cast("double") * 100_000 / F.col("distance_m").cast("double"),
        ),
    )


def heavy_throttle_share(frames: DataFrame, threshold: int = THROTTLE_THRESHOLD) -> DataFrame:
    """Per vehicle: ignition-on frames with a throttle reading, how many were heavy, and the share."""
    flat = flat_frames(frames).where(
        F.col("device_id").isNotNull() & F.col("ignition") & F.col("throttle_level").isNotNull()
    )
    counts = flat.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("on_frames"),
        F.sum(F.when(F.col("throttle_level") >= threshold, 1).otherwise(0)).cast("long").alias(
            "heavy_frames"
        ),
    )
    return counts.withColumn("share", F.col("heavy_frames") / F.col("on_frames"))


def late_frames(frames: DataFrame, late_after_seconds: int = 600) -> DataFrame:
    """Per vehicle: frames counted, frames received more than ``late_after_seconds`` late, top delay."""
    timed = frames.select(
        device_id_of(F.col("attributes.deviceId")).alias("device_id"),
        parse_iso_utc(F.col("timestamp")).alias("created"),
        parse_iso_utc(F.col("server.timestamp")).alias("received"),
    ).where(F.col("device_id").isNotNull() & F.col("created").isNotNull() & F.col("received").isNotNull())
    delay_us = F.unix_micros("received") - F.unix_micros("created")
    return timed.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("frames"),
        F.sum(F.when(delay_us > late_after_seconds * 1_000_000, 1).otherwise(0)).cast("long").alias(
            "late_frames"
        ),
        (F.max(delay_us) / F.lit(1_000_000.0)).alias("max_delay_s"),
    )


def device_last_position(frames: DataFrame) -> DataFrame:
    """Each vehicle's latest frame with both coordinates: time, position, address and ignition."""
    candidates = timed_frames(frames).where(
        F.col("location_latitude").isNotNull() & F.col("location_longitude").isNotNull()
    )
    latest = candidates.groupBy("device_id").agg(
        F.max(
            F.struct(
                "timestamp",
                "id",
                "location_latitude",
                "location_longitude",
                "location_address",
                "ignition",
            )
        ).alias("_last")
    )
    return latest.select(
        "device_id",
        F.col("_last.timestamp").alias("created"),
        F.col("_last.location_latitude").alias("latitude"),
        F.col("_last.location_longitude").alias("longitude"),
        F.col("_last.location_address").alias("address"),
        F.col("_last.ignition").alias("ignition"),
    )


def approx_journey_quantiles(journey_rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per vehicle: journey count and approximate median and 90th percentile of distance and duration.

    ``percentile_approx`` keeps a mergeable sketch per group, so it combines map-side in one pass;
    ``accuracy`` 10,000 bounds the rank error to 0.01% of the group size.
    """
    duration = (F.unix_micros("end_timestamp") - F.unix_micros("start_timestamp")) / F.lit(1_000_000.0)
    rows = journey_rows.select("device_id", "distance", duration.alias("duration_s"))
    return rows.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("journeys"),
        F.percentile_approx("distance", 0.5, accuracy).cast("long").alias("distance_p50"),
        F.percentile_approx("distance", 0.9, accuracy).cast("long").alias("distance_p90"),
        F.percentile_approx("duration_s", 0.5, accuracy).alias("duration_p50"),
        F.percentile_approx("duration_s", 0.9, accuracy).alias("duration_p90"),
    )


def approx_active_devices_daily(frames: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per UTC day of device time: frame count and the approximate number of distinct vehicles.

    HyperLogLog++ sketches merge map-side, so the cost is one small row per task and day.
    """
    timed = timed_frames(frames).select("device_id", utc_day("timestamp").alias("day"))
    return timed.groupBy("day").agg(
        F.count(F.lit(1)).alias("frames"),
        F.approx_count_distinct("device_id", relative_sd).cast("long").alias("devices_approx"),
    )


def alerts_in_journeys(alerts: DataFrame, journey_rows: DataFrame) -> DataFrame:
    """Each alert with the journey it happened in, or ``parked`` when it fell outside every journey.

    A journey contains an alert of the same vehicle when ``start <= created <= end``. A vehicle's journeys
    follow one another; where two touch at the alert's time, the later one is named.
    """
    finished = journey_rows.where(F.col("end_timestamp").isNotNull())
    placed = with_latest_journey(alerts.select("id", "device_id", "created"), finished)
    journey = F.when(F.col("created") <= F.col("journey.end"), F.col("journey.id"))
    return placed.select("id", "device_id", "created", journey.alias("journey_id"), journey.isNull().alias("parked"))


def vehicle_stops(journeys: DataFrame) -> DataFrame:
    """Where and how long each vehicle stood between two of its journeys.

    One row per journey that another of the same vehicle follows; the last one may still be under way.
    """
    following = F.lead("start_timestamp").over(Window.partitionBy("device_id").orderBy("start_timestamp", "end_timestamp"))
    stops = journeys.withColumn("stop_end", following).where(F.col("stop_end").isNotNull())
    seconds = (F.unix_micros("stop_end") - F.unix_micros("end_timestamp")) / 1_000_000
    return stops.select(
        "device_id",
        F.col("end_timestamp").alias("stop_start"),
        "stop_end",
        seconds.alias("duration_s"),
        F.col("end_location_address").alias("location_address"),
        F.col("end_location_latitude").alias("location_latitude"),
        F.col("end_location_longitude").alias("location_longitude"),
    )


def device_day_rollup(frames: DataFrame) -> DataFrame:
    """Per vehicle and UTC day: frames, located frames and seconds with ignition on.

    The time between two neighbouring frames that both have the ignition on counts, however long it is,
    on the days it falls in; frames without ignition state are passed over. Frames are ordered within
    their day only. What crosses midnight comes from each day's first and last state, carried over days
    without any; days without frames have no row.
    """
    day_us = 86_400_000_000
    timed = timed_frames(frames).select(
        "device_id", utc_day("timestamp").alias("day"), F.unix_micros("timestamp").alias("t"), "id", "ignition", "located"
    )
    state = F.when(F.col("ignition").isNotNull(), F.struct("t", "id", "ignition"))
    in_day = Window.partitionBy("device_id", "day").orderBy("state")
    earlier = F.lag("state").over(in_day)
    both_on = earlier.ignition & F.col("state.ignition")
    days = (
        timed.withColumn("state", state)
        .withColumn("on_us", F.when(both_on, F.col("state.t") - earlier.t))
        .groupBy("device_id", "day")
        .agg(
            F.count("*").alias("frames"),
            F.sum(F.col("located").cast("long")).alias("located_frames"),
            F.coalesce(F.sum("on_us"), F.lit(0)).alias("on_us"),
            F.min("state").alias("first"),
            F.max("state").alias("last"),
        )
    )
    over_days = Window.partitionBy("device_id").orderBy("day")
    before = F.last("last", ignorenulls=True).over(over_days.rowsBetween(Window.unboundedPreceding, -1))
    after = F.first("first", ignorenulls=True).over(over_days.rowsBetween(1, Window.unboundedFollowing))
    begin = F.unix_date("day").cast("long") * day_us
    into = F.when(F.col("before.ignition") & F.col("first.ignition"), F.col("first.t") - begin).otherwise(0)
    out_of = F.when(F.col("last.ignition") & F.col("after.ignition"), begin + day_us - F.col("last.t")).otherwise(0)
    through = F.when(F.col("before.ignition") & F.col("after.ignition"), day_us).otherwise(0)
    on_us = F.when(F.col("first").isNull(), through).otherwise(F.col("on_us") + into + out_of)
    return days.withColumns({"before": before, "after": after}).select(
        "device_id", "day", "frames", "located_frames", (on_us / 1_000_000).alias("ignition_on_s")
    )
