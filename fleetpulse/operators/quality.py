"""Data-quality reports over raw telemetry frames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import parse_iso_utc
from fleetpulse.operators.frames import with_doubles, device_id_of

# Fields that drive journeys and alerts, in report order.
QUALITY_FIELDS = [
    "timestamp",
    "attributes.deviceId",
    "ignition.status",
    "gnss.coordinate",
    "gnss.coordinate.lat",
    "gnss.coordinate.lng",
    "gnss.address",
    "can.vehicle.mileage.distance",
    "can.fuel.consumed.volume",
    "can.fuel.level",
    "can.vehicle.pedals.throttle.level",
]


def _unusable(field: str) -> F.Column:
    value = F.col(field)
    if field == "timestamp":
        return value.isNotNull() & parse_iso_utc(value).isNull()
    if field == "attributes.deviceId":
        return value.isNotNull() & device_id_of(value).isNull()
    return F.lit(False)


def frame_quality_report(frames: DataFrame) -> DataFrame:
    """Per field: input rows, rows where it is null (a null parent counts), and unusable values.

    One global aggregation with partial combining computes every count in a single scan; the
    one-row result is then unpivoted to one row per field.
    """
    sums = [F.count(F.lit(1)).alias("rows")]
    for i, field in enumerate(QUALITY_FIELDS):
        sums.append(F.sum(F.col(field).isNull().cast("long")).alias(f"n{i}"))
        sums.append(F.sum(_unusable(field).cast("long")).alias(f"u{i}"))
    totals = frames.agg(*sums)
    per_field = F.array(
        *[
            F.struct(
                F.lit(field).alias("field"),
                F.col("rows").alias("rows"),
                F.coalesce(F.col(f"n{i}"), F.lit(0)).cast("long").alias("nulls"),
                F.coalesce(F.col(f"u{i}"), F.lit(0)).cast("long").alias("unusable"),
            )
            for i, field in enumerate(QUALITY_FIELDS)
        ]
    )
    return totals.select(F.inline(per_field))


def frame_content_digest(frames: DataFrame) -> F.Column:
    """SHA-256 of a frame's content without its receipt time (``server``); -0.0 counts as 0.0."""
    fields = [f for f in frames.schema.fields if f.name != "server"]
    content = F.struct(*[with_doubles(F.col(f.name), f.dataType, lambda v: v + 0.0).alias(f.name) for f in fields])
    return F.sha2(F.to_json(content), 256)


def frame_id_conflicts(frames: DataFrame) -> DataFrame:
    """Frame ids that occur with two or more different contents (receipt time ignored).

    A plain id-based deduplication would merge these. Each row shuffles only its id and a
    content digest, and exact copies collapse map-side before the shuffle.
    """
    variants = frames.select("id", frame_content_digest(frames).alias("_digest")).groupBy(
        "id", "_digest"
    ).agg(F.count(F.lit(1)).alias("_rows"))
    per_id = variants.groupBy("id").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("_rows").cast("long").alias("rows")
    )
    return per_id.where(F.col("variants") >= 2)
