"""Reading the platform's tables from a folder of Parquet datasets."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Tables of the platform, each stored as ``<name>.parquet`` under one folder.
TABLES = ("telemetry_frames", "telemetry_messages", "journey_records", "alert_records")


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; filters and column selections applied later reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))
