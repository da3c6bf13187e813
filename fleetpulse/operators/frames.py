"""Flat views of raw telemetry frames.

Every operator starts from :func:`flat_frames`, a narrow projection of the nested frame holding
only the fields that drive journeys and alerts. Selecting leaf fields first lets the Parquet
reader prune the rest of the nested schema.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StructType

from fleetpulse.functions import parse_iso_utc


def device_id_of(text: Column | str) -> Column:
    """Vehicle key: the device id text as BIGINT; surrounding spaces are ignored, junk is null."""
    text = F.col(text) if isinstance(text, str) else text
    return text.try_cast("long")


def flat_frames(frames: DataFrame) -> DataFrame:
    """One row per frame with parsed time, vehicle key and the fields used downstream.

    Columns: ``id``, ``device_id``, ``timestamp`` (device time, parsed as UTC), ``ignition``,
    ``located`` (the coordinate struct is present; its fields may still be null),
    ``location_address``, ``location_latitude``, ``location_longitude``, ``odometer``,
    ``fuel_used``, ``fuel_level``, ``throttle_level``.
    """
    return frames.select(
        F.col("id"),
        device_id_of(F.col("attributes.deviceId")).alias("device_id"),
        parse_iso_utc(F.col("timestamp")).alias("timestamp"),
        F.col("ignition.status").alias("ignition"),
        F.col("gnss.coordinate").isNotNull().alias("located"),
        F.col("gnss.address").alias("location_address"),
        F.col("gnss.coordinate.lat").alias("location_latitude"),
        F.col("gnss.coordinate.lng").alias("location_longitude"),
        F.col("can.vehicle.mileage.distance").alias("odometer"),
        F.col("can.fuel.consumed.volume").alias("fuel_used"),
        F.col("can.fuel.level").alias("fuel_level"),
        F.col("can.vehicle.pedals.throttle.level").alias("throttle_level"),
    )


def leaf_paths(kind: StructType, above: str = "") -> list[str]:
    """Dotted paths of all fields that are not structs themselves."""
    paths = []
    for field in kind.fields:
        path = above + field.name
        paths += leaf_paths(field.dataType, path + ".") if isinstance(field.dataType, StructType) else [path]
    return paths


def with_doubles(value: Column, kind: DataType, use: Callable[[Column], Column]) -> Column:
    """``value`` with every double in it, however deep in structs, replaced by what ``use`` makes of it."""
    if isinstance(kind, DoubleType):
        return use(value)
    if isinstance(kind, StructType) and "double" in kind.simpleString():
        fields = [with_doubles(value[f.name], f.dataType, use).alias(f.name) for f in kind.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value


def finite_values(value: Column, kind: DataType) -> Column:
    """``value`` with null for every NaN and infinity in it."""
    return with_doubles(value, kind, lambda v: F.when(F.abs(v) < float("inf"), v))


def _snake(path: str) -> str:
    return re.sub("([A-Z])", r"_\1", path).lower().replace(".", "_")


def leaf_columns(kind: StructType) -> list[Column]:
    """Every leaf field of a nested frame as a column named by its path in snake case."""
    return [F.col(path).alias(_snake(path)) for path in leaf_paths(kind)]


def first_deliveries(frames: DataFrame) -> DataFrame:
    """One nested row per frame, however often it was delivered, with the first receipt time.

    Rows that agree in everything but ``server`` are deliveries of one frame. The first has the earliest
    readable receipt time, then the smallest text. One aggregation; repeats are combined before the shuffle.
    """
    receipt = F.col("server.timestamp")
    received = parse_iso_utc(receipt)
    first = F.min(
        F.struct(received.isNull().alias("unread"), received.alias("at"), receipt.isNull().alias("missing"), receipt.alias("timestamp"))
    )
    content = [c for c in frames.columns if c != "server"]
    frame = frames.groupBy(*content).agg(first.alias("_first"))
    whole = frame.withColumn("server", F.struct(F.col("_first.timestamp").alias("timestamp")))
    return whole.select(*frames.columns)


def dedupe_frames(frames: DataFrame) -> DataFrame:
    """:func:`first_deliveries` with all fields as flat columns."""
    return first_deliveries(frames).select(*leaf_columns(frames.schema))


def wide_frames(frames: DataFrame) -> DataFrame:
    """Every frame with all its fields as flat columns, named by their paths in snake case.

    The device time is parsed, ``device_id`` is a number, and address and coordinates are
    ``location_address``, ``location_latitude`` and ``location_longitude`` at the end. No row is dropped.
    """
    own = {"timestamp": parse_iso_utc(F.col("timestamp"))}
    last = {
        "device_id": device_id_of(F.col("attributes.deviceId")),
        "location_address": F.col("gnss.address"),
        "location_latitude": F.col("gnss.coordinate.lat"),
        "location_longitude": F.col("gnss.coordinate.lng"),
    }
    moved = {"attributes.deviceId", "gnss.address", "gnss.coordinate.lat", "gnss.coordinate.lng"}
    kept = [path for path in leaf_paths(frames.schema) if path not in moved]
    flat = [
        own.get(path, F.col(path)).alias(_snake(path)) for path in kept
    ]
    return frames.select(*flat, *(value.alias(name) for name, value in last.items()))


def timed_frames(frames: DataFrame) -> DataFrame:
    """:func:`flat_frames` restricted to rows with a vehicle key and a readable device time."""
    return flat_frames(frames).where(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull())


def parse_frame_times(frames: DataFrame) -> DataFrame:
    """Device and receipt time of every frame, as text and parsed, one row per input row."""
    return frames.select(
        F.col("id"),
        F.col("timestamp"),
        parse_iso_utc(F.col("timestamp")).alias("created"),
        F.col("server.timestamp").alias("server_timestamp"),
        parse_iso_utc(F.col("server.timestamp")).alias("received"),
    )
