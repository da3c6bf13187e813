"""Intermediate tables in the shared checkpoint folder.

A step that several later steps read is written once as Parquet, so that a lost executor costs only
its running tasks and no step is computed twice. The folders are removed when the application ends, or
before that by :func:`discard`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.session import new_work_dir


_made: list[str] = []


def folders_made() -> list[str]:
    """All folders that this process has made and not discarded, in order."""
    return list(_made)


def discard(spark: SparkSession, folders: list[str]) -> None:
    """Remove folders that this process made, once nothing reads them any more."""
    for folder in [f for f in _made if f in folders]:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        _made.remove(folder)


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name under the shared checkpoint folder, deleted when the application ends."""
    folder = new_work_dir(spark, purpose)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    _made.append(folder)
    return folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new shared folder and return the table read from there."""
    spark = df.sparkSession
    folder = work_folder(spark, purpose) + "/table"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
