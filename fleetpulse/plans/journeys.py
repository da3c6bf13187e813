"""Journey queries over a folder of platform tables.

Each function takes a session and the folder holding the tables and returns a lazy DataFrame.
The ``*_SQL`` constants are the DuckDB statements of the expected result the tests compare them with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import journeys as J
from fleetpulse.plans.expected_sql import JOURNEYS_CTE
from fleetpulse.sources import read_table


def frames_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "telemetry_frames")


def journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ignition-on journeys of every vehicle with start, end, distance and fuel used."""
    return J.journeys(frames_table(spark, tables_dir))


def ignition_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located frames flagged where ignition differs from the previous located frame."""
    return J.ignition_changes(frames_table(spark, tables_dir))


def run_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ignition-on located frames numbered by run (count of off-to-on steps so far)."""
    return J.run_numbers(frames_table(spark, tables_dir))


def run_start_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept frame with its run's first time and location."""
    return J.run_start_values(frames_table(spark, tables_dir))


def run_end_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept frame with its run's last time and last non-null location fields."""
    return J.run_end_values(frames_table(spark, tables_dir))


def counter_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept frame with odometer and fuel-used increases within its run."""
    return J.counter_deltas(frames_table(spark, tables_dir))


def run_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One journey row per run, from the kept frames."""
    return J.run_totals_from_frames(frames_table(spark, tables_dir))


def audit_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journeys with a null start time or start address, one row per problem."""
    return J.audit_journeys(journeys(spark, tables_dir))


JOURNEY_SELECT = """id, device_id, start_timestamp, start_location_address, start_location_latitude,
       start_location_longitude, end_timestamp, end_location_address, end_location_latitude,
       end_location_longitude, distance, consumption, label"""

JOURNEYS_SQL = f"WITH {JOURNEYS_CTE}\nSELECT {JOURNEY_SELECT} FROM journeys"

RUN_TOTALS_SQL = JOURNEYS_SQL

IGNITION_CHANGES_SQL = (
    f"WITH {JOURNEYS_CTE}\nSELECT id, device_id, ts AS timestamp, ignition, "
    "CAST(state_changed AS INTEGER) AS state_changed FROM flagged"
)

RUN_NUMBERS_SQL = (
    f"WITH {JOURNEYS_CTE}\nSELECT id, device_id, ts AS timestamp, "
    "CAST(state_changed AS INTEGER) AS state_changed, "
    "CAST(state_changed_group AS BIGINT) AS state_changed_group FROM kept"
)

COUNTER_DELTAS_SQL = (
    f"WITH {JOURNEYS_CTE}\nSELECT id, device_id, CAST(state_changed_group AS BIGINT) "
    "AS state_changed_group, CAST(distance AS BIGINT) AS distance, "
    "CAST(consumption AS BIGINT) AS consumption FROM deltas"
)

RUN_START_VALUES_SQL = (
    f"WITH {JOURNEYS_CTE}\nSELECT k.id, k.device_id, CAST(k.state_changed_group AS BIGINT) "
    "AS state_changed_group, r.start_timestamp, r.start_location_address, "
    "r.start_location_latitude, r.start_location_longitude FROM kept k JOIN runs r "
    "ON k.device_id = r.device_id AND k.state_changed_group = r.state_changed_group"
)

RUN_END_VALUES_SQL = (
    f"WITH {JOURNEYS_CTE}\nSELECT k.id, k.device_id, CAST(k.state_changed_group AS BIGINT) "
    "AS state_changed_group, r.end_timestamp, r.end_location_address, "
    "r.end_location_latitude, r.end_location_longitude FROM kept k JOIN runs r "
    "ON k.device_id = r.device_id AND k.state_changed_group = r.state_changed_group"
)

AUDIT_JOURNEYS_SQL = f"""WITH {JOURNEYS_CTE}
SELECT {JOURNEY_SELECT}, 'null_start_timestamp' AS problem FROM journeys
WHERE start_timestamp IS NULL
UNION ALL
SELECT {JOURNEY_SELECT}, 'null_start_address' AS problem FROM journeys
WHERE start_location_address IS NULL"""

