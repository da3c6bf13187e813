"""Summary, quality and stored-record queries, with their DuckDB SQL stating the expected result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import alerts as A
from fleetpulse.operators import driving
from fleetpulse.operators import journeys as J
from fleetpulse.operators import new_routes
from fleetpulse.operators import quality as Q
from fleetpulse.operators import records as R
from fleetpulse.operators import summaries as S
from fleetpulse.operators import tracks
from fleetpulse.operators.frames import timed_frames
from fleetpulse.plans.expected_sql import FLAT_FRAMES_CTE, JOURNEYS_CTE, iso_utc_sql, stable_id_sql
from fleetpulse.schemas import FRAME_WITH_LIMIT
from fleetpulse.sources import read_table
from fleetpulse.sources.messages import readable_frames


def _frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "telemetry_frames")


def throttle_events_per_journey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per finished journey: heavy-throttle alerts inside it and their highest level."""
    frames = _frames(spark, tables_dir)
    return S.throttle_events_per_journey(J.journeys(frames), timed_frames(frames))


def fuel_theft_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each suspected fuel theft with the journey it happened in, or marked as parked."""
    frames = _frames(spark, tables_dir)
    return S.alerts_in_journeys(A.fuel_theft_events(frames), J.journeys(frames))


def vehicle_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place and length of every stop between two journeys of a vehicle."""
    return S.vehicle_stops(J.journeys(_frames(spark, tables_dir)))


def device_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle and UTC day: journeys, distance, fuel, heavy-throttle and fuel-theft alerts."""
    frames = _frames(spark, tables_dir)
    return S.device_daily_summary(
        J.journeys(frames), A.throttle_events(frames), A.fuel_theft_events(frames)
    )


def journey_fuel_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle: total distance and fuel over its journeys and fuel per 100 km."""
    return S.journey_fuel_efficiency(J.journeys(_frames(spark, tables_dir)))


def heavy_throttle_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle: share of ignition-on frames with the throttle at 20 percent or more."""
    return S.heavy_throttle_share(_frames(spark, tables_dir))


def late_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle: frames received more than ten minutes late and the longest delay."""
    return S.late_frames(_frames(spark, tables_dir))


def device_last_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last known position of every vehicle."""
    return S.device_last_position(_frames(spark, tables_dir))


def approx_journey_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle: approximate median and 90th percentile of journey distance and duration."""
    return S.approx_journey_quantiles(J.journeys(_frames(spark, tables_dir)))


def approx_active_devices_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: frames and approximate distinct reporting vehicles."""
    return S.approx_active_devices_daily(_frames(spark, tables_dir))


def frame_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per driving field: rows, nulls and unusable values."""
    return Q.frame_quality_report(_frames(spark, tables_dir))


def frame_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frame ids seen with different content."""
    return Q.frame_id_conflicts(_frames(spark, tables_dir))


def stored_alerts_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored alerts with repeated writes collapsed."""
    return R.collapse_repeats(read_table(spark, tables_dir, "alert_records"))


def stored_journeys_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored journeys with repeated writes collapsed."""
    return R.collapse_repeats(read_table(spark, tables_dir, "journey_records"))


def alerts_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored alerts per UTC day and type, after collapsing repeats."""
    return R.alerts_daily_counts(read_table(spark, tables_dir, "alert_records"))


def device_day_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle and UTC day: frames, located frames and time with ignition on."""
    return S.device_day_rollup(_frames(spark, tables_dir))


def new_route_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes driven more than once that no label covers yet."""
    return new_routes.new_route_candidates(R.collapse_repeats(read_table(spark, tables_dir, "journey_records")))


def speeding_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When, for how long and by how much each vehicle drove above the speed limit its messages report."""
    messages = readable_frames(read_table(spark, tables_dir, "telemetry_messages"), declared=FRAME_WITH_LIMIT)
    return driving.speeding_periods(driving.speed_readings(messages.select("frame.*")))


def fleet_peak_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most vehicles under way at one moment of each day."""
    return driving.fleet_peak_use(read_table(spark, tables_dir, "journey_records"))


def fuel_theft_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much fuel each suspected theft took, in the vehicle's own unit."""
    return driving.fuel_theft_losses(_frames(spark, tables_dir))


def journey_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The path of every journey, reduced to the points that shape it."""
    return tracks.journey_tracks(_frames(spark, tables_dir))


THROTTLE_EVENTS_PER_JOURNEY_SQL = f"""WITH {JOURNEYS_CTE},
throttle AS (
  SELECT device_id, ts AS created, throttle_level FROM timed WHERE throttle_level >= 20
)
SELECT j.device_id, j.start_timestamp, j.end_timestamp,
       count(t.created) AS throttle_events, CAST(max(t.throttle_level) AS INTEGER) AS max_level
FROM journeys j LEFT JOIN throttle t
  ON t.device_id = j.device_id AND t.created BETWEEN j.start_timestamp AND j.end_timestamp
WHERE j.end_timestamp IS NOT NULL
GROUP BY j.id, j.device_id, j.start_timestamp, j.end_timestamp"""

FUEL_THEFT_CONTEXT_SQL = f"""WITH {JOURNEYS_CTE},
readings AS (SELECT *, epoch_us(ts) AS t FROM timed WHERE fuel_level IS NOT NULL),
scored AS (
  SELECT *,
         lag(t) OVER (PARTITION BY device_id ORDER BY t, id) AS prev_t,
         max({{'t': t, 'id': id, 'level': fuel_level}}) OVER (
           PARTITION BY device_id ORDER BY t
           RANGE BETWEEN UNBOUNDED PRECEDING AND 300000000 PRECEDING) AS baseline
  FROM readings),
fuel AS (
  SELECT {stable_id_sql('fuel', 'device_id', 't', 'id')} AS id, device_id, ts AS created
  FROM scored
  WHERE baseline IS NOT NULL AND prev_t - baseline.t < 300000000
    AND baseline.level - fuel_level >= 5),
numbered AS (SELECT *, row_number() OVER () AS rn FROM fuel),
matched AS (
  SELECT n.rn, n.id, n.device_id, n.created,
         arg_max(j.id, j.start_timestamp) AS journey_id
  FROM numbered n LEFT JOIN journeys j
    ON j.device_id = n.device_id AND n.created BETWEEN j.start_timestamp AND j.end_timestamp
  GROUP BY n.rn, n.id, n.device_id, n.created)
SELECT id, device_id, created, journey_id, journey_id IS NULL AS parked FROM matched"""

DEVICE_DAILY_SUMMARY_SQL = f"""WITH {JOURNEYS_CTE},
throttle AS (SELECT device_id, ts FROM timed WHERE throttle_level >= 20),
readings AS (
  SELECT *, epoch_us(ts) AS t FROM timed WHERE fuel_level IS NOT NULL),
scored AS (
  SELECT *,
         lag(t) OVER (PARTITION BY device_id ORDER BY t, id) AS prev_t,
         max({{'t': t, 'id': id, 'level': fuel_level}}) OVER (
           PARTITION BY device_id ORDER BY t
           RANGE BETWEEN UNBOUNDED PRECEDING AND 300000000 PRECEDING) AS baseline
  FROM readings),
fuel AS (
  SELECT device_id, ts FROM scored
  WHERE baseline IS NOT NULL AND prev_t - baseline.t < 300000000
    AND baseline.level - fuel_level >= 5),
parts AS (
  SELECT device_id, CAST(start_timestamp AS DATE) AS day, 1 AS journeys, distance AS distance_m,
         consumption, 0 AS throttle_events, 0 AS fuel_events FROM journeys
  UNION ALL
  SELECT device_id, CAST(ts AS DATE), 0, 0, 0, 1, 0 FROM throttle
  UNION ALL
  SELECT device_id, CAST(ts AS DATE), 0, 0, 0, 0, 1 FROM fuel)
SELECT device_id, day, CAST(sum(journeys) AS BIGINT) AS journeys,
       CAST(sum(distance_m) AS BIGINT) AS distance_m, CAST(sum(consumption) AS BIGINT) AS consumption,
       CAST(sum(throttle_events) AS BIGINT) AS throttle_events,
       CAST(sum(fuel_events) AS BIGINT) AS fuel_events
FROM parts GROUP BY device_id, day"""

JOURNEY_FUEL_EFFICIENCY_SQL = f"""WITH {JOURNEYS_CTE}
SELECT device_id, count(*) AS journeys, CAST(sum(distance) AS BIGINT) AS distance_m,
       CAST(sum(consumption) AS BIGINT) AS consumption,
       CASE WHEN sum(distance) > 0
            THEN CAST(sum(consumption) AS DOUBLE) * 100000 / CAST(sum(distance) AS DOUBLE) END
         AS per_100km
FROM journeys GROUP BY device_id"""

HEAVY_THROTTLE_SHARE_SQL = f"""WITH {FLAT_FRAMES_CTE}
SELECT device_id, count(*) AS on_frames,
       CAST(sum(CASE WHEN throttle_level >= 20 THEN 1 ELSE 0 END) AS BIGINT) AS heavy_frames,
       CAST(sum(CASE WHEN throttle_level >= 20 THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS share
FROM flat WHERE device_id IS NOT NULL AND ignition AND throttle_level IS NOT NULL
GROUP BY device_id"""

LATE_FRAMES_SQL = f"""WITH t AS (
  SELECT TRY_CAST(trim(attributes.deviceId) AS BIGINT) AS device_id,
         {iso_utc_sql('"timestamp"')} AS created,
         {iso_utc_sql('server."timestamp"')} AS received
  FROM telemetry_frames)
SELECT device_id, count(*) AS frames,
       CAST(sum(CASE WHEN epoch_us(received) - epoch_us(created) > 600000000 THEN 1 ELSE 0 END)
            AS BIGINT) AS late_frames,
       CAST(max(epoch_us(received) - epoch_us(created)) AS DOUBLE) / 1000000 AS max_delay_s
FROM t WHERE device_id IS NOT NULL AND created IS NOT NULL AND received IS NOT NULL
GROUP BY device_id"""

DEVICE_LAST_POSITION_SQL = f"""WITH {FLAT_FRAMES_CTE},
c AS (SELECT * FROM timed WHERE location_latitude IS NOT NULL AND location_longitude IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, id DESC) AS rn FROM c)
SELECT device_id, ts AS created, location_latitude AS latitude, location_longitude AS longitude,
       location_address AS address, ignition
FROM r WHERE rn = 1"""

FRAME_QUALITY_REPORT_SQL = f"""WITH f AS (
  SELECT *, {iso_utc_sql('"timestamp"')} AS parsed,
         TRY_CAST(trim(attributes.deviceId) AS BIGINT) AS device_key
  FROM telemetry_frames),
agg AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE "timestamp" IS NULL) AS n0,
    count(*) FILTER (WHERE "timestamp" IS NOT NULL AND parsed IS NULL) AS u0,
    count(*) FILTER (WHERE attributes.deviceId IS NULL) AS n1,
    count(*) FILTER (WHERE attributes.deviceId IS NOT NULL AND device_key IS NULL) AS u1,
    count(*) FILTER (WHERE ignition.status IS NULL) AS n2,
    count(*) FILTER (WHERE gnss.coordinate IS NULL) AS n3,
    count(*) FILTER (WHERE gnss.coordinate.lat IS NULL) AS n4,
    count(*) FILTER (WHERE gnss.coordinate.lng IS NULL) AS n5,
    count(*) FILTER (WHERE gnss.address IS NULL) AS n6,
    count(*) FILTER (WHERE can.vehicle.mileage.distance IS NULL) AS n7,
    count(*) FILTER (WHERE can.fuel.consumed.volume IS NULL) AS n8,
    count(*) FILTER (WHERE can.fuel.level IS NULL) AS n9,
    count(*) FILTER (WHERE can.vehicle.pedals.throttle.level IS NULL) AS n10
  FROM f)
SELECT 'timestamp' AS field, n AS rows, n0 AS nulls, u0 AS unusable FROM agg
UNION ALL SELECT 'attributes.deviceId', n, n1, u1 FROM agg
UNION ALL SELECT 'ignition.status', n, n2, CAST(0 AS BIGINT) FROM agg
UNION ALL SELECT 'gnss.coordinate', n, n3, CAST(0 AS BIGINT) FROM agg
UNION ALL SELECT 'gnss.coordinate.lat', n, n4, CAST(0 AS BIGINT) FROM agg
UNION ALL SELECT 'gnss.coordinate.lng', n, n5, CAST(0 AS BIGINT) FROM agg
UNION ALL SELECT 'gnss.address', n, n6, CAST(0 AS BIGINT) FROM agg
UNION ALL SELECT 'can.vehicle.mileage.distance', n, n7, CAST(0 AS BIGINT) FROM agg
UNION ALL SELECT 'can.fuel.consumed.volume', n, n8, CAST(0 AS BIGINT) FROM agg
UNION ALL SELECT 'can.fuel.level', n, n9, CAST(0 AS BIGINT) FROM agg
UNION ALL SELECT 'can.vehicle.pedals.throttle.level', n, n10, CAST(0 AS BIGINT) FROM agg"""

FRAME_ID_CONFLICTS_SQL = """WITH v AS (
  SELECT id, count(DISTINCT (version, "timestamp", attributes, device, can, gnss, ignition))
           AS variants,
         count(*) AS rows
  FROM telemetry_frames GROUP BY id)
SELECT id, variants, rows FROM v WHERE variants >= 2"""

STORED_ALERTS_DEDUPE_SQL = """SELECT min(id) AS id, device_id, created, type_id, location_address,
       location_latitude, location_longitude, value
FROM alert_records
GROUP BY device_id, created, type_id, location_address, location_latitude, location_longitude,
         value"""

STORED_JOURNEYS_DEDUPE_SQL = """SELECT min(id) AS id, device_id, start_timestamp,
       start_location_address, start_location_latitude, start_location_longitude, end_timestamp,
       end_location_address, end_location_latitude, end_location_longitude, distance, consumption,
       label
FROM journey_records
GROUP BY device_id, start_timestamp, start_location_address, start_location_latitude,
         start_location_longitude, end_timestamp, end_location_address, end_location_latitude,
         end_location_longitude, distance, consumption, label"""

ALERTS_DAILY_COUNTS_SQL = f"""WITH d AS ({STORED_ALERTS_DEDUPE_SQL})
SELECT CAST(created AT TIME ZONE 'UTC' AS DATE) AS day, type_id, count(*) AS alerts,
       count(DISTINCT device_id) AS devices
FROM d GROUP BY 1, 2"""
