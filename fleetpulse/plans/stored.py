"""Stored-table queries: parsed times, flat stored frames, NOT NULL checks, lookups and views."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import frames
from fleetpulse.operators import journeys as J
from fleetpulse.operators import lookups as L
from fleetpulse.operators import stored as ST
from fleetpulse.operators import views as V
from fleetpulse.operators.frames import parse_frame_times, wide_frames
from fleetpulse.operators.summaries import utc_day
from fleetpulse.plans.expected_sql import JOURNEYS_CTE, iso_utc_sql
from fleetpulse.schemas import STORED_FRAME_DDL
from fleetpulse.sources import read_table

# Buckets of the stored frame table; a table is read with the number it was written with.
FRAME_BUCKETS = 256


def _frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "telemetry_frames")


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device and receipt time of every frame, as text and parsed as UTC."""
    return parse_frame_times(_frames(spark, tables_dir))


def flatten_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw frame with all its fields as flat columns, parsed time and numeric vehicle id."""
    return wide_frames(_frames(spark, tables_dir))


def dedupe_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every frame once, however often it was delivered, with its first receipt time."""
    return frames.dedupe_frames(read_table(spark, tables_dir, "telemetry_frames"))


def stored_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat 13-column stored-frames table built from raw frames."""
    return ST.stored_frames(_frames(spark, tables_dir))


def conform_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journeys checked against the stored journeys table's NOT NULL rules."""
    return ST.conform_journeys(J.journeys(_frames(spark, tables_dir)))


def journeys_by_device(spark: SparkSession, tables_dir: str, device_id: int) -> DataFrame:
    """All stored journeys of one vehicle."""
    return L.rows_of_device(read_table(spark, tables_dir, "journey_records"), device_id)


def journeys_by_label(spark: SparkSession, tables_dir: str, device_id: int, label: str) -> DataFrame:
    """A vehicle's stored journeys carrying exactly ``label``."""
    return L.journeys_with_label(read_table(spark, tables_dir, "journey_records"), device_id, label)


def journey_by_id(spark: SparkSession, tables_dir: str, device_id: int, journey_id: str) -> DataFrame:
    """Exactly one stored journey, or an error saying it is missing or ambiguous."""
    return L.exactly_one(read_table(spark, tables_dir, "journey_records"), device_id, journey_id, "journey")


def events_by_device(spark: SparkSession, tables_dir: str, device_id: int) -> DataFrame:
    """All stored alerts of one vehicle."""
    return L.rows_of_device(read_table(spark, tables_dir, "alert_records"), device_id)


def event_by_id(spark: SparkSession, tables_dir: str, device_id: int, alert_id: str) -> DataFrame:
    """Exactly one stored alert, or an error saying it is missing or ambiguous."""
    return L.exactly_one(read_table(spark, tables_dir, "alert_records"), device_id, alert_id, "alert")


def write_frame_table(frames: DataFrame, path: str, buckets: int = FRAME_BUCKETS) -> DataFrame:
    """Write stored frames bucketed by vehicle to the new folder ``path``, for lookups that read one bucket.

    A vehicle's frames are written by several tasks, one for each day and vehicle, so that a vehicle with
    very many frames holds none up. Returns the table as :func:`read_frame_table` gives it.
    """
    rows = ST.stored_frames(frames)
    spread = rows.repartition("device_id", utc_day("created"))
    name = f"written_frames_{uuid.uuid4().hex}"
    spread.write.bucketBy(buckets, "device_id").sortBy("device_id", "id").option("path", path).saveAsTable(name)
    return frames.sparkSession.table(name)


def read_frame_table(spark: SparkSession, path: str, buckets: int = FRAME_BUCKETS) -> DataFrame:
    """Open frames written by :func:`write_frame_table` with the same number of buckets, in any session."""
    name = f"stored_frames_{uuid.uuid4().hex}"
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {name} ({STORED_FRAME_DDL}) USING parquet CLUSTERED BY (device_id) "
        f"SORTED BY (device_id, id) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    return spark.table(name)


def frames_by_device(frame_table: DataFrame, device_id: int) -> DataFrame:
    """All stored frames of one vehicle; of a bucketed table only its bucket is read."""
    return L.rows_of_device(frame_table, device_id)


def frame_by_id(frame_table: DataFrame, device_id: int, frame_id: int) -> DataFrame:
    """Exactly one stored frame, or an error saying it is missing or ambiguous."""
    return L.exactly_one(frame_table, device_id, frame_id, "frame")


def journey_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored journeys rendered as 13 display strings."""
    return V.journey_view(read_table(spark, tables_dir, "journey_records"))


def event_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored alerts rendered as 8 display strings."""
    return V.event_view(read_table(spark, tables_dir, "alert_records"))


def frame_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored frames rendered as display strings with a nested location."""
    return V.frame_view(stored_frames(spark, tables_dir))


def view_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's journey views as one JSON array."""
    return V.journey_views_as_json(read_table(spark, tables_dir, "journey_records"))


PARSE_TIMESTAMPS_SQL = f"""SELECT id, "timestamp", {iso_utc_sql('"timestamp"')} AS created,
       server."timestamp" AS server_timestamp, {iso_utc_sql('server."timestamp"')} AS received
FROM telemetry_frames"""

STORED_FRAME_ROWS_SQL = f"""SELECT id, TRY_CAST(trim(attributes.deviceId) AS BIGINT) AS device_id,
       {iso_utc_sql('"timestamp"')} AS created,
       {iso_utc_sql('server."timestamp"')} AS received,
       CASE WHEN gnss.coordinate IS NOT NULL THEN {iso_utc_sql('"timestamp"')} END
         AS location_created,
       gnss.address AS location_address,
       CAST(gnss.coordinate.lat AS DECIMAL(11,7)) AS location_latitude,
       CAST(gnss.coordinate.lng AS DECIMAL(11,7)) AS location_longitude,
       gnss.altitude AS location_altitude, CAST(gnss.speed AS FLOAT) AS location_speed,
       coalesce(gnss.coordinate.lat IS NOT NULL AND gnss.coordinate.lng IS NOT NULL, false)
         AS location_valid,
       CAST(gnss.course AS FLOAT) AS location_course, ignition.status AS ignition
FROM telemetry_frames"""

STORED_FRAMES_SQL = f"""SELECT * FROM ({STORED_FRAME_ROWS_SQL})
WHERE id IS NOT NULL AND device_id IS NOT NULL AND created IS NOT NULL AND received IS NOT NULL"""

CONFORM_TABLES_SQL = f"""WITH {JOURNEYS_CTE},
checked AS (
  SELECT *, CASE WHEN id IS NULL THEN 'id' WHEN device_id IS NULL THEN 'device_id'
                 WHEN start_timestamp IS NULL THEN 'start_timestamp'
                 WHEN start_location_address IS NULL THEN 'start_location_address'
                 WHEN start_location_latitude IS NULL THEN 'start_location_latitude'
                 WHEN start_location_longitude IS NULL THEN 'start_location_longitude' END AS reason
  FROM journeys)
SELECT id, device_id, start_timestamp, start_location_address, start_location_latitude,
       start_location_longitude, end_timestamp, end_location_address, end_location_latitude,
       end_location_longitude, distance, consumption, label, reason IS NULL AS accepted, reason
FROM checked"""


def shortest_text_sql(column: str, kind: str = "FLOAT", max_digits: int = 17) -> str:
    """DuckDB text of the shortest plain decimal reading back as the value, as in Spark."""
    value = f"CAST({column} AS {kind})"
    branches = " ".join(
        f"WHEN CAST(TRY_CAST(round_even(CAST({value} AS DOUBLE), {p}) AS DECIMAL(38,{p})) AS {kind}) = {value} "
        f"THEN CAST(TRY_CAST(round_even(CAST({value} AS DOUBLE), {p}) AS DECIMAL(38,{p})) AS VARCHAR)"
        for p in range(1, max_digits + 1)
    )
    return f"CASE {branches} ELSE CAST({value} AS VARCHAR) END"


def _float_text_sql(column: str) -> str:
    return f"coalesce({shortest_text_sql(column)}, '')"


JOURNEY_VIEW_SQL = f"""SELECT coalesce(id, '') AS id, CAST(device_id AS VARCHAR) AS device_id,
       coalesce(CAST(epoch_us(start_timestamp) // 1000 AS VARCHAR), '') AS start_timestamp,
       coalesce(start_location_address, '') AS start_location_address,
       {_float_text_sql('start_location_latitude')} AS start_location_latitude,
       {_float_text_sql('start_location_longitude')} AS start_location_longitude,
       coalesce(CAST(epoch_us(end_timestamp) // 1000 AS VARCHAR), '') AS end_timestamp,
       coalesce(end_location_address, '') AS end_location_address,
       {_float_text_sql('end_location_latitude')} AS end_location_latitude,
       {_float_text_sql('end_location_longitude')} AS end_location_longitude,
       coalesce(CAST(distance AS VARCHAR), '') AS distance,
       coalesce(CAST(consumption AS VARCHAR), '') AS consumption,
       coalesce(label, '') AS label
FROM journey_records"""

EVENT_VIEW_SQL = f"""SELECT id, CAST(device_id AS VARCHAR) AS device_id,
       CAST(epoch_us(created) // 1000 AS VARCHAR) AS created, CAST(type_id AS VARCHAR) AS type_id,
       coalesce(location_address, '') AS location_address,
       {_float_text_sql('location_latitude')} AS location_latitude,
       {_float_text_sql('location_longitude')} AS location_longitude, value
FROM alert_records"""


def _blank_sql(expr: str) -> str:
    return f"coalesce({expr}, '')"


FRAME_VIEW_SQL = f"""SELECT {_blank_sql('CAST(id AS VARCHAR)')} AS id,
       {_blank_sql('CAST(device_id AS VARCHAR)')} AS device_id,
       {_blank_sql('CAST(epoch_us(created) // 1000 AS VARCHAR)')} AS created,
       {_blank_sql('CAST(epoch_us(received) // 1000 AS VARCHAR)')} AS received,
       struct_pack(
         created := {_blank_sql('CAST(epoch_us(location_created) // 1000 AS VARCHAR)')},
         address := {_blank_sql('location_address')},
         latitude := {_blank_sql('CAST(location_latitude AS VARCHAR)')},
         longitude := {_blank_sql('CAST(location_longitude AS VARCHAR)')},
         altitude := {_blank_sql(shortest_text_sql('location_altitude', 'DOUBLE'))},
         speed := {_blank_sql(shortest_text_sql('location_speed'))},
         valid := {_blank_sql('CAST(location_valid AS VARCHAR)')},
         course := {_blank_sql(shortest_text_sql('location_course'))}
       ) AS location,
       {_blank_sql('CAST(ignition AS VARCHAR)')} AS ignition
FROM ({STORED_FRAMES_SQL})"""
