"""Stored journeys and alerts: collapsing repeated writes and daily counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.summaries import utc_day


def collapse_repeats(records: DataFrame, id_column: str = "id") -> DataFrame:
    """One row per group of rows equal in every column except the id; the smallest id is kept.

    Nulls compare equal and text is compared exactly. The grouping aggregates partially before
    the shuffle, so a group with very many copies is reduced inside each task.
    """
    others = [c for c in records.columns if c != id_column]
    kept = records.groupBy(*others).agg(F.min(id_column).alias(id_column))
    return kept.select(*records.columns)


def alerts_daily_counts(alerts: DataFrame) -> DataFrame:
    """Per UTC day and alert type, after collapsing repeats: alerts and distinct vehicles."""
    unique = collapse_repeats(alerts)
    return unique.groupBy(utc_day("created").alias("day"), "type_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.countDistinct("device_id").alias("devices"),
    )
