"""Mixing sources to target weights, with the documents of a mix dealt evenly over output shards.

Every source is cut into blocks of documents by hash. A target above a source's size takes the whole
source again and again, and the last, partial pass takes blocks in a random order until the target is
reached; the block it is reached in is taken by document, and its last document by words. A splitting
tree then shares each source's blocks out among the shards: at each node a multivariate
hypergeometric draw says how many blocks of each source go to the left half. Each shard so gets a
random but exact share, and draws its blocks from the source's permuted list without overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.storage import stored
from fleetpulse.llm.words import word_counts

_WORDS_PER_SHARD = 1 << 28


def target_sizes(sizes: dict[str | None, int], weights: tuple[int, ...], max_repeats: int) -> dict[str | None, float]:
    """Words that each source gives: its weight's share of all words, at most so many times its size.

    Sources in code point order, null last, take the weights in turn. What a source cannot give is
    shared among the others by weight until none is above its limit.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target: dict[str | None, float] = {}
    free, left = set(order), float(sum(sizes.values()))
    while free:
        total = sum(weight[s] for s in free)
        full = {s for s in free if left * weight[s] / total > max_repeats * sizes[s]}
        if not full:
            return target | {s: left * weight[s] / total for s in free}
        target |= {s: float(max_repeats * sizes[s]) for s in full}
        left -= sum(target[s] for s in full)
        free -= full
    return target


def split_quotas(quotas: np.ndarray, shards: int, draw: np.random.Generator) -> np.ndarray:
    """Deal ``quotas`` (blocks of each source) to shards of equal size; returns shards x sources."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    size = int(quotas.sum()) * left // shards
    taken = draw.multivariate_hypergeometric(quotas, size, method="marginals")
    return np.concatenate(
        (split_quotas(taken, left, draw), split_quotas(quotas - taken, shards - left, draw))
    )


def _row_key() -> Column:
    """What tells documents apart, nulls included: only exact repeats have the same."""
    return F.struct("doc_id", "source", F.xxhash64("text").alias("digest"))


def _numbered(rows: DataFrame) -> DataFrame:
    """Rows with ``nth``, which numbers those with the same ``row`` from 1."""
    return rows.withColumn("nth", F.row_number().over(Window.partitionBy("row").orderBy(F.lit(0))))


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    """Documents with their number of words, a draw for their block and their place in it."""
    schema = docs.drop("text").schema.add("size", "long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch.column(name) for name in batch.schema.names if name != "text"}
            yield pa.RecordBatch.from_pydict(columns | {"size": pa.array(word_counts(batch.column("text")), pa.int64())})

    counted = docs.mapInArrow(count, schema)
    own = F.coalesce(F.col("doc_id").cast("string"), F.col("row.digest").cast("string"))
    draw = lambda n: F.when(F.col("doc_id").isNull(), F.xxhash64(own, F.lit(n))).otherwise(F.xxhash64("doc_id", F.lit(n)))
    return counted.withColumns(
        {
            "draw": draw(seed),
            "place": draw(seed + 1),
        }
    )


def mix_plan(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    max_repeats: int = 3,
    shards: int | None = None,
    blocks: int | None = None,
    seed: int = 17,
) -> DataFrame:
    """How often and where the mix takes each document.

    Returns ``doc_id, source, size`` (words), ``source_size``, ``target``, ``taken`` (words, repeats
    counted), ``copies`` (shards of the whole copies, one entry for each) and ``cut`` (words of a last
    partial copy in shard ``cut_shard``, else null). ``row`` and ``nth`` tell rows apart whose ``doc_id``
    is null or repeated. Reruns give the same plan. Documents without
    words are taken with their block.

    Unless given, there is a shard for every 2**28 words, and at least 64, and the sources together have
    eight blocks for each shard, and each at least 512. A row for each block comes to the driver: sources
    are the named parts of a mix, not single sites.
    """
    spark = docs.sparkSession
    keyed = docs.select("doc_id", "source", "text", _row_key().alias("row"))
    sized = stored(_numbered(_sized(keyed, seed)), "document-sizes")
    total, n_sources = sized.groupBy("source").agg(F.sum("size").alias("n")).agg(F.sum("n"), F.count("*")).first()
    shards = shards or max(64, (total or 0) // _WORDS_PER_SHARD)
    blocks = blocks or max(512, 8 * shards // max(n_sources, 1))
    sized = sized.withColumn("block", F.pmod("draw", F.lit(blocks)).cast("int")).drop("draw")
    found = sized.groupBy("source", "block").agg(F.sum("size").alias("size")).collect()
    by_source: dict[str | None, dict[int, int]] = {}
    for row in found:
        by_source.setdefault(row.source, {})[row.block] = row["size"]
    sizes = {s: sum(b.values()) for s, b in by_source.items()}
    targets = target_sizes(sizes, weights, max_repeats)

    draw = np.random.Generator(np.random.PCG64(seed))
    order = sorted(by_source, key=lambda s: (s is None, s or ""))
    slots, split = [], {}  # per source: blocks in the order they are taken; the block taken in part
    for source in order:
        own, left, taken = by_source[source], round(targets[source]), []
        while own and sizes[source] and left >= sizes[source]:
            taken += draw.permutation(sorted(own)).tolist()
            left -= sizes[source]
        for block in draw.permutation(sorted(own)).tolist() if left else []:
            if own[block] > left:
                split[source] = (block, left)
                break
            taken.append(block)
            left -= own[block]
        slots.append(taken)
    quotas = split_quotas(np.array([len(s) for s in slots], np.int64), shards, draw) if slots else np.zeros((shards, 0), int)
    rows = []
    for i, source in enumerate(order):
        shard_of = np.repeat(np.arange(shards), quotas[:, i]).tolist()
        copies: dict[int, list[int]] = {block: [] for block in sorted(by_source[source])}
        for block, shard in zip(slots[i], shard_of):
            copies[block].append(shard)
        part, budget = split.get(source, (None, 0))
        rows += [
            (source, block, sizes[source], targets[source], held, budget if block == part else None, int(draw.integers(shards)))
            for block, held in copies.items()
        ]
    plan = spark.createDataFrame(
        rows,
        "_source string, _block int, source_size long, target double, copies array<int>, budget long, cut_shard int",
    )
    dealt = sized.join(
        plan, sized.source.eqNullSafe(plan._source) & (sized.block == plan._block)
    ).drop("_source", "_block")
    # documents of a block that is taken in part, in their random order, until its budget is used
    before = Window.partitionBy("source", "block").orderBy("place", "row", "nth").rowsBetween(Window.unboundedPreceding, -1)
    room = F.col("budget") - F.coalesce(F.sum("size").over(before), F.lit(0))
    partial = dealt.filter(F.col("budget").isNotNull()).withColumn(
        "cut", F.when(room > 0, F.least(room, F.col("size")))
    )
    whole = dealt.filter(F.col("budget").isNull()).withColumn("cut", F.lit(None).cast("long"))
    return whole.union(partial).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (F.size("copies") * F.col("size") + F.coalesce("cut", F.lit(0))).alias("taken"),
        "copies",
        "cut",
        "cut_shard",
        "row",
        "nth",
    )


def mixed_documents(docs: DataFrame, plan: DataFrame, seed: int = 17) -> DataFrame:
    """The documents of the mix: one row for each copy, with its ``shard``, shuffled within shards.

    The text of a partial copy ends after its last word taken.
    """
    copies = F.concat(
        F.transform("copies", lambda shard: F.struct(shard.alias("shard"), F.lit(None).cast("long").alias("words"))),
        F.when(F.col("cut") > 0, F.array(F.struct(F.col("cut_shard").alias("shard"), F.col("cut").alias("words"))))
        .otherwise(F.array()),
    )
    dealt = plan.select("row", "nth", F.posexplode(copies).alias("_copy", "_dealt"))
    pieces = F.split("text", "(?<=[^\\x20\\x09-\\x0D])(?=[\\x20\\x09-\\x0D])", -1)  # each ends with a word
    words = F.col("_dealt.words").cast("int")
    return (
        _numbered(docs.select(F.struct(*docs.drop("shard").columns).alias("_doc"), _row_key().alias("row")))
        .join(dealt, ["row", "nth"])
        .select("_doc.*", "_copy", "_dealt", F.col("row.digest").alias("_digest"), F.col("nth").alias("_nth"))
        .withColumn("text", F.when(words.isNotNull(), F.array_join(F.slice(pieces, F.lit(1), words), "")).otherwise(F.col("text")))
        .withColumn("shard", F.col("_dealt.shard"))
        .repartition("shard")
        .sortWithinPartitions("shard", F.xxhash64("doc_id", "_copy", F.lit(seed)), "_digest", "_nth")
        .select(*docs.drop("shard").columns, "shard")
    )
