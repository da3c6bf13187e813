"""Display views: stored rows rendered as the strings the lookup service returns, and JSON export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.functions import epoch_millis_text, shortest_decimal_text
from fleetpulse.schemas import JOURNEY_COLUMNS

JOURNEY_VIEW_COLUMNS = JOURNEY_COLUMNS


def _blank(column: F.Column) -> F.Column:
    return F.coalesce(column, F.lit(""))


def journey_view_columns() -> list[F.Column]:
    """The 13 display columns of a journey view."""
    return [
        _blank(F.col("id")).alias("id"),
        _blank(F.col("device_id").cast("string")).alias("device_id"),
        _blank(epoch_millis_text("start_timestamp")).alias("start_timestamp"),
        _blank(F.col("start_location_address")).alias("start_location_address"),
        _blank(shortest_decimal_text("start_location_latitude")).alias("start_location_latitude"),
        _blank(shortest_decimal_text("start_location_longitude")).alias("start_location_longitude"),
        _blank(epoch_millis_text("end_timestamp")).alias("end_timestamp"),
        _blank(F.col("end_location_address")).alias("end_location_address"),
        _blank(shortest_decimal_text("end_location_latitude")).alias("end_location_latitude"),
        _blank(shortest_decimal_text("end_location_longitude")).alias("end_location_longitude"),
        _blank(F.col("distance").cast("string")).alias("distance"),
        _blank(F.col("consumption").cast("string")).alias("consumption"),
        _blank(F.col("label")).alias("label"),
    ]


def journey_view(journeys: DataFrame) -> DataFrame:
    """Journeys as 13 strings; times as epoch milliseconds, coordinates as 32-bit floats, nulls ''."""
    return journeys.select(*journey_view_columns())


def event_view(alerts: DataFrame) -> DataFrame:
    """Alerts as 8 strings; missing locations blanked, a missing value stays null."""
    return alerts.select(
        F.col("id"),
        F.col("device_id").cast("string").alias("device_id"),
        epoch_millis_text("created").alias("created"),
        F.col("type_id").cast("string").alias("type_id"),
        _blank(F.col("location_address")).alias("location_address"),
        _blank(shortest_decimal_text("location_latitude")).alias("location_latitude"),
        _blank(shortest_decimal_text("location_longitude")).alias("location_longitude"),
        F.col("value"),
    )


def frame_view(stored_frames: DataFrame) -> DataFrame:
    """Stored frames as strings, with the eight location fields nested under ``location``."""
    location = F.struct(
        _blank(epoch_millis_text("location_created")).alias("created"),
        _blank(F.col("location_address")).alias("address"),
        _blank(F.col("location_latitude").cast("decimal(11,7)").cast("string")).alias("latitude"),
        _blank(F.col("location_longitude").cast("decimal(11,7)").cast("string")).alias("longitude"),
        _blank(shortest_decimal_text("location_altitude", single=False)).alias("altitude"),
        _blank(shortest_decimal_text("location_speed")).alias("speed"),
        _blank(F.col("location_valid").cast("string")).alias("valid"),
        _blank(shortest_decimal_text("location_course")).alias("course"),
    )
    return stored_frames.select(
        _blank(F.col("id").cast("string")).alias("id"),
        _blank(F.col("device_id").cast("string")).alias("device_id"),
        _blank(epoch_millis_text("created")).alias("created"),
        _blank(epoch_millis_text("received")).alias("received"),
        location.alias("location"),
        _blank(F.col("ignition").cast("string")).alias("ignition"),
    )


JOURNEY_VIEW_SCHEMA = T.ArrayType(
    T.StructType([T.StructField(c, T.StringType(), True) for c in JOURNEY_VIEW_COLUMNS])
)


def journey_views_as_json(journeys: DataFrame) -> DataFrame:
    """One row per vehicle: its journey views as one JSON array.

    Objects are ordered by start time, then id, then the object text. The array is built by one
    aggregation per vehicle; its size is the vehicle's journey count, which the format requires.
    """
    views = journeys.select(
        F.col("device_id").alias("_device"),
        F.col("start_timestamp").alias("_start"),
        F.col("id").alias("_id"),
        F.to_json(F.struct(*journey_view_columns())).alias("_json"),
    )
    grouped = views.groupBy("_device").agg(
        F.array_sort(F.collect_list(F.struct("_start", "_id", "_json"))).alias("_items")
    )
    return grouped.select(
        F.col("_device").alias("device_id"),
        F.concat(
            F.lit("["), F.array_join(F.transform("_items", lambda item: item["_json"]), ","), F.lit("]")
        ).alias("journeys_json"),
    )


def read_journey_views_json(exported: DataFrame) -> DataFrame:
    """Parse exported per-vehicle JSON arrays back into journey view rows."""
    parsed = exported.select(F.explode(F.from_json("journeys_json", JOURNEY_VIEW_SCHEMA)).alias("v"))
    return parsed.select("v.*")
