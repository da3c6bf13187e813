"""Alerts raised from telemetry: heavy throttle (type 1) and suspected fuel theft (type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import stable_id
from fleetpulse.operators.frames import timed_frames
from fleetpulse.operators.journeys import DAY_SECONDS, time_bucket
from fleetpulse.schemas import FUEL_ALERT_VALUE, FUEL_TYPE, THROTTLE_TYPE

THROTTLE_THRESHOLD = 20
FUEL_DROP = 5
FUEL_GAP_SECONDS = 300


def alert_id(kind: str, device_id: str, created: str, frame_id: str):
    """Stable alert id: same vehicle, time and frame give the same id on every run."""
    return stable_id(kind, device_id, F.unix_micros(F.col(created)), frame_id)


def throttle_alerts(flat: DataFrame, threshold: int = THROTTLE_THRESHOLD) -> DataFrame:
    """Heavy-throttle alerts from flat timed frames: one per frame with level >= ``threshold``.

    No ignition or location filter and no merging of consecutive frames; repeated input rows
    give repeated alerts. A narrow filter and projection: no shuffle.
    """
    return flat.where(F.col("throttle_level") >= threshold).select(
        alert_id("throttle", "device_id", "timestamp", "id").alias("id"),
        "device_id",
        F.col("timestamp").alias("created"),
        F.lit(THROTTLE_TYPE).cast("long").alias("type_id"),
        "location_address",
        "location_latitude",
        "location_longitude",
        F.concat(F.col("throttle_level").cast("string"), F.lit("%")).alias("value"),
    )


def throttle_events(frames: DataFrame, threshold: int = THROTTLE_THRESHOLD) -> DataFrame:
    """Heavy-throttle alerts from raw telemetry frames."""
    return throttle_alerts(timed_frames(frames), threshold)


def fuel_readings(frames: DataFrame) -> DataFrame:
    """Timed frames that carry a tank level: the input of the fuel rule."""
    return timed_frames(frames).where(F.col("fuel_level").isNotNull()).select(
        "id",
        "device_id",
        "timestamp",
        "fuel_level",
        "location_address",
        "location_latitude",
        "location_longitude",
    )


def fuel_drops(
    readings: DataFrame,
    min_drop: int = FUEL_DROP,
    min_gap_seconds: int = FUEL_GAP_SECONDS,
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Tank readings at which fuel theft is suspected, each with ``baseline_level``, the level it fell from.

    The rule keeps a buffer per vehicle, in (time, id) order. For each reading, the baseline is the newest buffered
    reading at least ``min_gap_seconds`` older; if it exists and its level exceeds the current one
    by ``min_drop`` or more, an alert is raised. Then the baseline and everything older leave the
    buffer and the current reading joins it.

    Closed form used here: with ``b`` the latest reading at least the gap older and ``p`` the
    reading just before, an alert is raised exactly when ``b`` exists, ``p.t - b.t`` is below the
    gap (so no earlier reading already used ``b``) and the drop is large enough.

    Scale: readings are windowed per vehicle and day, not per vehicle. A day's window sees the
    readings of the last ``min_gap_seconds`` of the day before (a halo) and one *anchor*: the
    newest reading older than that halo, found through a one-row-per-day summary. That is all the
    history the closed form can look at, so the result equals the per-vehicle window.
    """
    if bucket_seconds < min_gap_seconds:
        raise ValueError("bucket_seconds must be at least min_gap_seconds")
    gap_us = min_gap_seconds * 1_000_000
    bucket_us = bucket_seconds * 1_000_000
    timed = readings.withColumn("_t", F.unix_micros("timestamp")).withColumn(
        "_own", time_bucket("timestamp", bucket_seconds)
    )
    halo_start = (F.col("_own") + 1) * F.lit(bucket_us) - F.lit(gap_us)
    # One scan: each reading belongs to its own day, and a reading in the last gap of a day is
    # also context for the next day.
    days = F.when(F.col("_t") >= halo_start, F.array(F.col("_own"), F.col("_own") + 1)).otherwise(
        F.array(F.col("_own"))
    )
    spread = timed.withColumn("_bucket", F.explode(days)).withColumn(
        "_context", F.col("_bucket") != F.col("_own")
    )
    base = timed.withColumn("_bucket", F.col("_own"))

    reading = F.struct(
        F.col("_t").alias("t"), F.col("id").alias("id"), F.col("fuel_level").alias("level")
    )
    summary = base.groupBy("device_id", "_bucket").agg(
        F.max(reading).alias("_last"),
        F.max(F.when(F.col("_t") < halo_start, reading)).alias("_last_before_halo"),
    )
    across = Window.partitionBy("device_id").orderBy("_bucket")
    anchors = summary.select(
        "device_id",
        "_bucket",
        F.greatest(
            F.max("_last").over(across.rangeBetween(Window.unboundedPreceding, -2)),
            F.max("_last_before_halo").over(across.rangeBetween(-1, -1)),
        ).alias("_anchor"),
    ).where(F.col("_anchor").isNotNull())
    anchors = anchors.select(
        F.col("_anchor.id").alias("id"),
        "device_id",
        F.lit(None).cast("timestamp").alias("timestamp"),
        F.col("_anchor.level").alias("fuel_level"),
        F.lit(None).cast("string").alias("location_address"),
        F.lit(None).cast("double").alias("location_latitude"),
        F.lit(None).cast("double").alias("location_longitude"),
        F.col("_anchor.t").alias("_t"),
        "_bucket",
        F.lit(True).alias("_context"),
    )

    extended = spread.drop("_own").unionByName(anchors)
    in_order = Window.partitionBy("device_id", "_bucket").orderBy("_t", "id")
    old_enough = (
        Window.partitionBy("device_id", "_bucket")
        .orderBy("_t")
        .rangeBetween(Window.unboundedPreceding, -gap_us)
    )
    scored = extended.withColumns(
        {
            "_prev_t": F.lag("_t").over(in_order),
            "_baseline": F.max(reading).over(old_enough),
        }
    )
    fired = scored.where(
        ~F.col("_context")
        & F.col("_baseline").isNotNull()
        & (F.col("_prev_t") - F.col("_baseline.t") < gap_us)
        & (F.col("_baseline.level") - F.col("fuel_level") >= min_drop)
    )
    return fired.select(*readings.columns, F.col("_baseline.level").alias("baseline_level"))


def fuel_theft_alerts(readings: DataFrame, **options) -> DataFrame:
    """Suspected fuel-theft alerts from tank readings, found as in :func:`fuel_drops`."""
    return fuel_drops(readings, **options).select(
        alert_id("fuel", "device_id", "timestamp", "id").alias("id"),
        "device_id",
        F.col("timestamp").alias("created"),
        F.lit(FUEL_TYPE).cast("long").alias("type_id"),
        "location_address",
        "location_latitude",
        "location_longitude",
        F.lit(FUEL_ALERT_VALUE).alias("value"),
    )


def fuel_theft_events(frames: DataFrame, **options) -> DataFrame:
    """Suspected fuel-theft alerts from raw telemetry frames."""
    return fuel_theft_alerts(fuel_readings(frames), **options)



def reconciled_alerts(live: DataFrame, true: DataFrame) -> DataFrame:
    """Live alerts against those of the complete readings: one row per vehicle and time of either.

    ``status`` is ``confirmed`` (in both), ``missed`` (only in ``true``) or ``false`` (only in ``live``).
    """
    key = ["device_id", "created"]
    seen = live.select(*key, F.lit(True).alias("_live")).distinct()
    found = true.select(*key, F.lit(True).alias("_true")).distinct()
    status = (
        F.when(F.col("_live").isNull(), "missed").when(F.col("_true").isNull(), "false").otherwise("confirmed")
    )
    return seen.join(found, key, "full").select(*key, status.alias("status"))
