"""Shared pieces of the DuckDB SQL that states the expected result of the Spark queries.

Each query that can be stated in SQL has such a statement next to its plan, written for DuckDB
over the same tables registered as views under their names. They share the flat-frame projection
below, which parses time and vehicle key exactly as the Spark operators do.
"""

from __future__ import annotations


def iso_utc_sql(text: str) -> str:
    """DuckDB expression parsing ISO-8601 UTC text as the Spark ``parse_iso_utc`` does."""
    return (
        f"CASE WHEN regexp_full_match({text}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:[0-5]\\d"
        f"(\\.\\d{{1,9}})?Z') THEN try_strptime(substr({text}, 1, 19), '%Y-%m-%dT%H:%M:%S') + "
        f"to_microseconds(CAST(rpad(substr(regexp_extract({text}, '\\.(\\d{{1,9}})Z$', 1), 1, 6), "
        f"6, '0') AS BIGINT)) END"
    )


def stable_id_sql(kind: str, *parts: str) -> str:
    """DuckDB expression equal to the Spark ``stable_id``."""
    cols = ", ".join(f"coalesce(CAST({p} AS VARCHAR), '\\N')" for p in parts)
    digest = f"md5(concat_ws('|', '{kind}', {cols}))"
    return (
        f"concat_ws('-', substr({digest}, 1, 8), substr({digest}, 9, 4), substr({digest}, 13, 4), "
        f"substr({digest}, 17, 4), substr({digest}, 21, 12))"
    )


# One row per frame with the fields that drive journeys and alerts.
FLAT_FRAMES_CTE = f"""
flat AS (
  SELECT id,
         TRY_CAST(trim(attributes.deviceId) AS BIGINT) AS device_id,
         {iso_utc_sql('"timestamp"')} AS ts,
         ignition.status AS ignition,
         gnss.coordinate IS NOT NULL AS located,
         gnss.address AS location_address,
         gnss.coordinate.lat AS location_latitude,
         gnss.coordinate.lng AS location_longitude,
         can.vehicle.mileage.distance AS odometer,
         can.fuel.consumed.volume AS fuel_used,
         can.fuel.level AS fuel_level,
         can.vehicle.pedals.throttle.level AS throttle_level
  FROM telemetry_frames
),
timed AS (SELECT * FROM flat WHERE device_id IS NOT NULL AND ts IS NOT NULL)"""

# Journeys over the flat frames, step by step with per-vehicle windows.
JOURNEYS_CTE = f"""{FLAT_FRAMES_CTE},
located AS (SELECT * FROM timed WHERE located),
flagged AS (
  SELECT *,
         CASE WHEN ignition IS NULL THEN NULL
              WHEN lag(ignition) OVER w IS NULL THEN 0
              WHEN ignition <> lag(ignition) OVER w THEN 1
              ELSE 0 END AS state_changed
  FROM located
  WINDOW w AS (PARTITION BY device_id ORDER BY ts, id)
),
kept AS (
  SELECT *,
         SUM(state_changed) OVER (PARTITION BY device_id ORDER BY ts, id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS state_changed_group
  FROM flagged WHERE ignition
),
deltas AS (
  SELECT *,
         coalesce(odometer - lag(odometer) OVER r, 0) AS distance,
         coalesce(fuel_used - lag(fuel_used) OVER r, 0) AS consumption
  FROM kept
  WINDOW r AS (PARTITION BY device_id, state_changed_group ORDER BY ts, id)
),
runs AS (
  SELECT device_id, state_changed_group,
         first(id ORDER BY ts, id) AS start_frame_id,
         min(ts) AS start_timestamp,
         first(location_address ORDER BY ts, id) AS start_location_address,
         first(location_latitude ORDER BY ts, id) AS start_location_latitude,
         first(location_longitude ORDER BY ts, id) AS start_location_longitude,
         max(ts) AS end_timestamp,
         last(location_address ORDER BY ts, id) FILTER (WHERE location_address IS NOT NULL)
           AS end_location_address,
         last(location_latitude ORDER BY ts, id) FILTER (WHERE location_latitude IS NOT NULL)
           AS end_location_latitude,
         last(location_longitude ORDER BY ts, id) FILTER (WHERE location_longitude IS NOT NULL)
           AS end_location_longitude,
         CAST(sum(distance) AS BIGINT) AS distance,
         CAST(sum(consumption) AS BIGINT) AS consumption
  FROM deltas GROUP BY device_id, state_changed_group
),
journeys AS (
  SELECT {stable_id_sql('journey', 'device_id', 'epoch_us(start_timestamp)', 'start_frame_id')} AS id,
         device_id, start_timestamp, start_location_address, start_location_latitude,
         start_location_longitude, end_timestamp, end_location_address, end_location_latitude,
         end_location_longitude, distance, consumption, '' AS label
  FROM runs
)"""
