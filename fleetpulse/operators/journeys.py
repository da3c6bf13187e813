"""Journeys: ignition-on runs of each vehicle, with start, end, distance and fuel used.

Rules, applied per vehicle in device-time order (ties broken by frame id):

* Only *located* frames take part: frames whose coordinate struct is present. Frames without one
  are invisible, so the runs on either side of them merge.
* ``state_changed`` is 1 when this frame's and the previous located frame's ignition are both
  known and differ, 0 when they are equal, when only the previous one is unknown, or on the first
  frame, and null when this frame's ignition is unknown.
* Only ignition-on frames are kept. The run number (``state_changed_group``) is the running sum of
  ``state_changed`` over the kept frames, so only a direct off-to-on step starts a new journey.
* Start values are the run's first frame, nulls kept. End values are the last non-null value of
  each column, chosen column by column.
* Distance and fuel used sum the increases of the cumulative counters between consecutive frames
  of a run. An increase is 0 on a run's first frame and when either counter is null; negative
  increases (counter resets) are kept.

Scale: a per-vehicle window would sort a vehicle's whole history in one task, and one vehicle may
hold a large share of all frames. Frames are therefore windowed per vehicle and *time bucket*
(one day by default, which bounds a bucket by what one tracker can send in a day). What a bucket
needs from earlier buckets -- the previous frame's ignition, the previous kept frame's counters and
the number of runs started so far -- comes from a one-row-per-bucket summary, carried forward with
a window over the summary and joined back. The result is identical to the per-vehicle window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import stable_id
from fleetpulse.operators.frames import flat_frames
from fleetpulse.session import ensure_checkpoint_dir

DAY_SECONDS = 86_400

_ORDER = ["timestamp", "id"]


def time_bucket(ts: Column | str, bucket_seconds: int) -> Column:
    """Index of the ``bucket_seconds``-long UTC interval holding ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def annotate_runs(located: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Add change flags, run numbers and counter increases to located frames.

    ``located`` holds one row per located frame with ``device_id``, ``timestamp``, ``id``,
    ``ignition``, ``odometer`` and ``fuel_used`` (other columns are carried along). Adds
    ``state_changed`` (int), ``state_changed_group`` (long, meaningful on ignition-on rows) and
    ``distance`` / ``consumption`` (long increases, 0 on rows that are not ignition-on).
    """
    df = located.withColumn("_bucket", time_bucket("timestamp", bucket_seconds))
    within = Window.partitionBy("device_id", "_bucket").orderBy(*_ORDER)
    before = within.rowsBetween(Window.unboundedPreceding, -1)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    kept_counters = F.when(
        F.col("ignition"),
        F.struct(F.col("odometer").alias("odometer"), F.col("fuel_used").alias("fuel_used")),
    )
    df = df.withColumns(
        {
            "_rn": F.row_number().over(within),
            "_local_prev_ign": F.lag("ignition").over(within),
            "_local_prev_kept": F.last(kept_counters, ignorenulls=True).over(before),
        }
    )
    # An off-to-on step inside the bucket; the first row's step is settled with the carry below.
    df = df.withColumn(
        "_local_start",
        F.coalesce(F.col("ignition") & ~F.col("_local_prev_ign"), F.lit(False)).cast("int"),
    )
    df = df.withColumn("_local_runs", F.sum("_local_start").over(upto))

    order_key = F.struct("timestamp", "id")
    summary = df.groupBy("device_id", "_bucket").agg(
        F.max(F.struct(order_key.alias("k"), F.col("ignition").alias("v")))["v"].alias("_last_ign"),
        F.min(F.struct(order_key.alias("k"), F.col("ignition").alias("v")))["v"].alias("_first_ign"),
        F.max(
            F.when(
                F.col("ignition"),
                F.struct(
                    order_key.alias("k"),
                    F.struct(
                        F.col("odometer").alias("odometer"), F.col("fuel_used").alias("fuel_used")
                    ).alias("v"),
                ),
            )
        )["v"].alias("_last_kept"),
        F.sum("_local_start").alias("_bucket_starts"),
    )
    across = Window.partitionBy("device_id").orderBy("_bucket")
    summary = summary.withColumns(
        {
            "_carry_ign": F.lag("_last_ign").over(across),
            "_carry_kept": F.last("_last_kept", ignorenulls=True).over(
                across.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    summary = summary.withColumn(
        "_first_start",
        F.coalesce(F.col("_first_ign") & ~F.col("_carry_ign"), F.lit(False)).cast("int"),
    )
    summary = summary.withColumn(
        "_carry_runs",
        F.coalesce(
            F.sum(F.col("_bucket_starts") + F.col("_first_start")).over(
                across.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("device_id", "_bucket", "_carry_ign", "_carry_kept", "_first_start", "_carry_runs")

    df = df.join(summary, ["device_id", "_bucket"])

    prev_ign = F.when(F.col("_rn") == 1, F.col("_carry_ign")).otherwise(F.col("_local_prev_ign"))
    state_changed = (
        F.when(F.col("ignition").isNull(), F.lit(None))
        .when(prev_ign.isNull(), F.lit(0))
        .when(F.col("ignition") != prev_ign, F.lit(1))
        .otherwise(F.lit(0))
        .cast("int")
    )
    run = (F.col("_carry_runs") + F.col("_first_start") + F.col("_local_runs")).cast("long")
    prev_kept = F.coalesce(F.col("_local_prev_kept"), F.col("_carry_kept"))
    continues = F.col("ignition") & (state_changed == 0) & prev_kept.isNotNull()

    def increase(counter: str) -> Column:
        return F.when(
            continues, F.coalesce(F.col(counter) - prev_kept[counter], F.lit(0))
        ).otherwise(F.lit(0)).cast("long")

    df = df.withColumns(
        {
            "state_changed": state_changed,
            "state_changed_group": run,
            "distance": increase("odometer"),
            "consumption": increase("fuel_used"),
        }
    )
    return df.drop(*[c for c in df.columns if c.startswith("_")])


def run_frames(frames: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Located frames of raw telemetry with change flags, run numbers and counter increases."""
    return run_frames_from_flat(flat_frames(frames), bucket_seconds)


def run_frames_from_flat(flat: DataFrame, bucket_seconds: int = DAY_SECONDS, also: tuple[str, ...] = ()) -> DataFrame:
    """As :func:`run_frames`, from frames already flattened by ``flat_frames``; columns in ``also`` are carried along."""
    located = flat.where(
        F.col("device_id").isNotNull() & F.col("timestamp").isNotNull() & F.col("located")
    ).select(
        "id",
        "device_id",
        "timestamp",
        "ignition",
        "location_address",
        "location_latitude",
        "location_longitude",
        "odometer",
        "fuel_used",
        *also,
    )
    return annotate_runs(located, bucket_seconds)


def ignition_changes(frames: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """One row per located frame with its ``state_changed`` flag."""
    return run_frames(frames, bucket_seconds).select(
        "id", "device_id", "timestamp", "ignition", "state_changed"
    )


def kept_run_frames(frames: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Ignition-on located frames with their run number and counter increases."""
    return run_frames(frames, bucket_seconds).where(F.col("ignition"))


def run_numbers(frames: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """One row per kept frame with ``state_changed`` and the run number ``state_changed_group``."""
    return kept_run_frames(frames, bucket_seconds).select(
        "id", "device_id", "timestamp", "state_changed", "state_changed_group"
    )


def counter_deltas(frames: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """One row per kept frame with the odometer and fuel-used increases since the run's last frame."""
    return kept_run_frames(frames, bucket_seconds).select(
        "id", "device_id", "state_changed_group", "distance", "consumption"
    )


def _run_values(kept: DataFrame) -> DataFrame:
    """Aggregate kept frames to one row per vehicle and run with start and end values and totals.

    ``min``/``max`` over structs led by (time, id) pick the first and last frame; the end columns
    each ignore their own nulls. All aggregates are partial-aggregation friendly, so a long run is
    combined map-side before the shuffle.
    """
    order_key = F.struct("timestamp", "id")

    def last_non_null(column: str) -> Column:
        return F.max(
            F.when(F.col(column).isNotNull(), F.struct(order_key.alias("k"), F.col(column).alias("v")))
        )["v"].alias(f"end_{column}")

    first = F.min(
        F.struct(
            order_key.alias("k"),
            F.col("id").alias("id"),
            F.col("timestamp").alias("timestamp"),
            F.col("location_address").alias("address"),
            F.col("location_latitude").alias("latitude"),
            F.col("location_longitude").alias("longitude"),
        )
    ).alias("_first")
    runs = kept.groupBy("device_id", "state_changed_group").agg(
        first,
        F.max("timestamp").alias("end_timestamp"),
        last_non_null("location_address"),
        last_non_null("location_latitude"),
        last_non_null("location_longitude"),
        F.sum("distance").alias("distance"),
        F.sum("consumption").alias("consumption"),
    )
    return runs.select(
        "device_id",
        "state_changed_group",
        F.col("_first.id").alias("start_frame_id"),
        F.col("_first.timestamp").alias("start_timestamp"),
        F.col("_first.address").alias("start_location_address"),
        F.col("_first.latitude").alias("start_location_latitude"),
        F.col("_first.longitude").alias("start_location_longitude"),
        "end_timestamp",
        F.col("end_location_address"),
        F.col("end_location_latitude"),
        F.col("end_location_longitude"),
        F.coalesce(F.col("distance"), F.lit(0)).cast("long").alias("distance"),
        F.coalesce(F.col("consumption"), F.lit(0)).cast("long").alias("consumption"),
    )


def journey_id(device_id: Column | str, start: Column | str, start_frame_id: Column | str) -> Column:
    """Stable journey id from the vehicle, the start time and the start frame's id."""
    start = F.col(start) if isinstance(start, str) else start
    return stable_id("journey", device_id, F.unix_micros(start), start_frame_id)


def _journey_columns() -> list[Column]:
    """The 13 columns of journeys, from rows of :func:`_run_values`."""
    ends = [f"{end}_{part}" for end in ("start", "end") for part in ("timestamp", "location_address", "location_latitude", "location_longitude")]
    own = journey_id("device_id", "start_timestamp", "start_frame_id").alias("id")
    return [own, *map(F.col, ["device_id", *ends, "distance", "consumption"]), F.lit("").alias("label")]


def run_totals(kept: DataFrame) -> DataFrame:
    """Collapse kept run frames to one journey row per vehicle and run (run number dropped)."""
    return _run_values(kept).select(*_journey_columns())


def journeys_with_start_frame(flat: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Journeys from flat frames plus ``start_frame_id``, the id of each journey's first frame."""
    kept = run_frames_from_flat(flat, bucket_seconds).where(F.col("ignition"))
    return _run_values(kept).select(*_journey_columns(), "start_frame_id")


def journeys(frames: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Raw telemetry frames to journeys (13 columns, ``label`` empty)."""
    return run_totals(kept_run_frames(frames, bucket_seconds))


def journeys_from_flat(flat: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Journeys from frames already flattened by ``flat_frames``."""
    return run_totals(run_frames_from_flat(flat, bucket_seconds).where(F.col("ignition")))


def _on_every_frame(frames: DataFrame, end: str, bucket_seconds: int) -> DataFrame:
    """Each kept frame with the time and place of its run's ``end`` ("start" or "end").

    Run frames are checkpointed, since they are both aggregated and returned.
    """
    ensure_checkpoint_dir(frames.sparkSession)
    kept = kept_run_frames(frames, bucket_seconds).drop("ignition", "odometer", "fuel_used").checkpoint()
    run = ["device_id", "state_changed_group"]
    values = [f"{end}_{part}" for part in ("timestamp", "location_address", "location_latitude", "location_longitude")]
    return kept.select("id", *run).join(_run_values(kept).select(*run, *values), run).select("id", *run, *values)


def run_start_values(frames: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Each kept frame with its run's first time and location, nulls kept."""
    return _on_every_frame(frames, "start", bucket_seconds)


def run_end_values(frames: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Each kept frame with its run's last time and last non-null address and coordinates."""
    return _on_every_frame(frames, "end", bucket_seconds)


def run_totals_from_frames(frames: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """:func:`run_totals` over raw frames; the same rows as :func:`journeys`."""
    return run_totals(kept_run_frames(frames, bucket_seconds))


def audit_journeys(journey_rows: DataFrame) -> DataFrame:
    """Journeys that cannot be stored as they are, one row per problem.

    ``problem`` is ``null_start_timestamp`` or ``null_start_address``; a journey with both gives
    two rows. An empty or blank address is present, not null.
    """
    checks = F.array(
        F.when(F.col("start_timestamp").isNull(), F.lit("null_start_timestamp")),
        F.when(F.col("start_location_address").isNull(), F.lit("null_start_address")),
    )
    flagged = journey_rows.where(
        F.col("start_timestamp").isNull() | F.col("start_location_address").isNull()
    )
    return flagged.withColumn("problem", F.explode(F.array_compact(checks)))
