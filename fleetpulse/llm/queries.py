"""Corpus queries over a folder of tables: ``(spark, tables_dir) -> DataFrame``.

Each runs one operator of this package over its whole table with production settings and returns
ids, counts and digests instead of texts, so that results are small and comparable between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import (
    classifier,
    embeddings,
    lines,
    mixing,
    near_copies,
    packing,
    quality,
    secret_spans,
    url_rules,
    warc,
    whitening,
)
from fleetpulse.sources.tables import read_table

# Host, beginning of the path, verdict. The longest rule that fits a URL decides.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def tokenizer_file() -> str:
    """The packing vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, longest fitting URL rule and verdict of every crawled page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), rules).drop("url")


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document's set of five-word shingles, and its group of near copies."""
    return near_copies.near_copy_components(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file())


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts of every document and whether it stays, given itself and its source."""
    return quality.judge_documents(read_table(spark, tables_dir, "documents"), keep=["doc_id"])


def shared_lines_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document, how many go because other documents hold them, and the rest's digest."""
    kept = lines.without_shared_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of every document."""
    return mixing.mix_plan(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", F.size("copies").alias("n_copies"), F.col("copies").alias("shards")
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What WARC archives of all pages say of each page after they are read back."""
    return warc.archived_pages(read_table(spark, tables_dir, "pages"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, from a classifier that a fifth of the documents never trains."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = classifier.train(docs, labels.filter(~held_out))
    return classifier.scored(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding vector among vectors of almost its direction."""
    return embeddings.near_vector_links(read_table(spark, tables_dir, "embeddings"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 largest whitened components of every embedding vector."""
    return whitening.whitened_components(read_table(spark, tables_dir, "embeddings"))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of known forms, and all spans."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = secret_spans.find_secrets(read_table(spark, tables_dir, "documents"), rank_file)

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(number, ("assign", "access", "hex")),
        F.sha2(joined(F.filter("spans", lambda s: s.kind != "random")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
