"""Alert queries over a folder of platform tables, with their DuckDB SQL stating the expected result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import alerts as A
from fleetpulse.plans.expected_sql import FLAT_FRAMES_CTE, stable_id_sql
from fleetpulse.sources import read_table


def throttle_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One heavy-throttle alert per frame with the throttle pedal at 20 percent or more."""
    return A.throttle_events(read_table(spark, tables_dir, "telemetry_frames"))


def fuel_theft_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suspected fuel theft: a drop of 5 points against a reading at least 5 minutes older."""
    return A.fuel_theft_events(read_table(spark, tables_dir, "telemetry_frames"))


THROTTLE_ALERTS_CTE = f"""{FLAT_FRAMES_CTE},
throttle AS (
  SELECT {stable_id_sql('throttle', 'device_id', 'epoch_us(ts)', 'id')} AS id,
         device_id, ts AS created, CAST(1 AS BIGINT) AS type_id, location_address,
         location_latitude, location_longitude,
         CAST(throttle_level AS VARCHAR) || '%' AS value, throttle_level
  FROM timed WHERE throttle_level >= 20
)"""

THROTTLE_EVENTS_SQL = f"""WITH {THROTTLE_ALERTS_CTE}
SELECT id, device_id, created, type_id, location_address, location_latitude, location_longitude,
       value
FROM throttle"""

# The fuel rule in closed form over a per-vehicle window.
FUEL_ALERTS_CTE = f"""{FLAT_FRAMES_CTE},
readings AS (SELECT *, epoch_us(ts) AS t FROM timed WHERE fuel_level IS NOT NULL),
scored AS (
  SELECT *,
         lag(t) OVER (PARTITION BY device_id ORDER BY t, id) AS prev_t,
         max({{'t': t, 'id': id, 'level': fuel_level}}) OVER (
           PARTITION BY device_id ORDER BY t
           RANGE BETWEEN UNBOUNDED PRECEDING AND 300000000 PRECEDING) AS baseline
  FROM readings
),
fuel AS (
  SELECT {stable_id_sql('fuel', 'device_id', 't', 'id')} AS id,
         device_id, ts AS created, CAST(2 AS BIGINT) AS type_id, location_address,
         location_latitude, location_longitude, '5% in less or 5 minutes' AS value
  FROM scored
  WHERE baseline IS NOT NULL AND prev_t - baseline.t < 300000000
    AND baseline.level - fuel_level >= 5
)"""

FUEL_THEFT_EVENTS_SQL = f"""WITH {FUEL_ALERTS_CTE}
SELECT id, device_id, created, type_id, location_address, location_latitude, location_longitude,
       value
FROM fuel"""
