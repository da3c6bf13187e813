"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, as a table, and all but the last return
documents again: their columns are those of the input, with ``n_chars`` following the text. A stage's
result must be written before the next stage begins, which removes the working tables behind it.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import lines, mixing, near_copies, packing, quality
from fleetpulse.llm.queries import tokenizer_file
from fleetpulse.llm.storage import discard, folders_made, stored
from fleetpulse.sources.tables import read_table

_READ = ["doc_id", "text", "source"]  # columns that stages read
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


_used: list[str] = []  # working tables behind the last stage's result


def _stage(make: Stage) -> Stage:
    """A stage that first removes the working tables of the stage before."""

    @functools.wraps(make)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        discard(spark, _used)
        before = folders_made()
        result = make(spark, docs, sf_dir)
        _used[:] = [folder for folder in folders_made() if folder not in before]
        return result

    return run_stage


def _apart(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``source`` of ``docs``, and all other columns out of the way in one struct."""
    others = [F.col(f"`{name}`") for name in docs.columns if name not in _READ]
    return docs.select(*_READ, F.struct(F.lit(0).alias("_"), *others).alias("_others"))


def _documents(changed: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like`` from rows of :func:`_apart`, with the number of characters brought up to date."""
    columns = [F.col(name) if name in _READ else F.col("_others")[name].alias(name) for name in like.columns]
    if "n_chars" in like.columns:
        columns[like.columns.index("n_chars")] = F.length("text").cast(like.schema["n_chars"].dataType).alias("n_chars")
    return changed.select(*columns)


@_stage
def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and come from a source that mostly does."""
    return _documents(quality.judge_documents(_apart(docs)).filter("kept"), docs)


@_stage
def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long lines that many of them share."""
    return _documents(lines.without_shared_lines(_apart(docs)), docs)


@_stage
def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, and all that have no id.

    Rows with one id are one document, of which the row that sorts first stays.
    """
    groups = near_copies.near_copy_components(docs)
    chosen = docs.join(groups.filter("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")
    single = chosen.groupBy("doc_id").agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*")
    return single.union(docs.filter(F.col("doc_id").isNull()))


@_stage
def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of all sources in their target shares; repeated ones appear once for each copy."""
    return _documents(mixing.mixed_documents(_apart(docs), mixing.mix_plan(docs)), docs)


@_stage
def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every document piece in training sequences."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", own_lines),
    ("near copies", one_of_each),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, each on what the one before has written."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
