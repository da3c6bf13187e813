"""Per-vehicle lookups over stored journeys, alerts and frames.

List lookups return every matching row, repeats included, in no order. By-id lookups must match
exactly one row: none raises :class:`RecordNotFound`, more than one raises
:class:`AmbiguousRecord`. Filters are plain column predicates, so they reach the Parquet scan
(or a relational source) as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class RecordNotFound(LookupError):
    """No stored row matches the requested vehicle and id."""


class AmbiguousRecord(LookupError):
    """More than one stored row matches the requested vehicle and id."""


def rows_of_device(records: DataFrame, device_id: int) -> DataFrame:
    """All rows of one vehicle."""
    return records.where(F.col("device_id") == F.lit(device_id).cast("long"))


def journeys_with_label(journeys: DataFrame, device_id: int, label: str) -> DataFrame:
    """A vehicle's rows whose label equals ``label`` exactly; a null label never matches."""
    return rows_of_device(journeys, device_id).where(F.col("label") == F.lit(label))


def exactly_one(records: DataFrame, device_id: int, record_id, kind: str) -> DataFrame:
    """The single row of a vehicle with the given id; raises when there are none or several.

    Only up to two rows are fetched to decide, whatever the table size.
    """
    matches = rows_of_device(records, device_id).where(F.col("id") == F.lit(record_id))
    found = len(matches.limit(2).collect())
    if found == 0:
        raise RecordNotFound(f"no {kind} {record_id!r} for vehicle {device_id}")
    if found > 1:
        raise AmbiguousRecord(f"{kind} {record_id!r} of vehicle {device_id} is stored more than once")
    return matches
