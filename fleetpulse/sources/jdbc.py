"""Relational stores over JDBC: parallel, filtered reads and appends.

The caller supplies the connection (URL and properties such as user, password and driver) and
the table; nothing is hard-coded. PostgreSQL ``uuid`` columns accept text when the connection
sets ``stringtype=unspecified``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table_slices(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    device_id: int | None = None,
) -> DataFrame:
    """Read a table in ``num_partitions`` parallel range slices of ``partition_column``.

    Bounds only shape the slices: rows outside them still land in the first or last slice, so
    every row is read exactly once. A ``device_id`` filter is pushed to the database as a WHERE
    clause (visible as ``PushedFilters`` in the plan).
    """
    df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                         upperBound=upper_bound, numPartitions=num_partitions,
                         properties={**properties, "pushDownPredicate": "true"})
    if device_id is not None:
        df = df.where(F.col("device_id") == F.lit(device_id).cast("long"))
    return df


def append_rows(df: DataFrame, url: str, table: str, properties: dict[str, str],
                batch_size: int = 10_000) -> None:
    """Append rows to an existing table; columns the rows lack are left to their defaults."""
    df.write.option("batchsize", batch_size).jdbc(url, table, mode="append", properties=properties)
