"""Documents whose word shingles overlap: an exact Jaccard join by grouped prefixes.

Two documents link when their sets of word shingles have a Jaccard similarity of at least a given
percentage. With the shingles of every set in one order, rarest first, linked documents share one of
their first few (their prefix). Most shingles occur in one document only, so most documents have no
shared shingle in their prefix and drop out before anything is compared.

1. Shingle hashes go to hash buckets as packed arrays, where those found in several documents are
   counted and sent back to their documents. Very frequent shingles are recognised beforehand from
   a count table of fixed size; they keep out of the buckets and come last in the order.
2. Documents with an equal set are one class; classes with an identical prefix and size are one
   group. Groups that share a prefix shingle are compared through a few leaders, and linked classes
   are merged into components.
3. Only classes that share a prefix shingle and are still in different components are then compared
   with each other, in blocks, so that large groups of copies cost no pairs within them, and no link
   between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.components import connected_components
from fleetpulse.llm.storage import stored
from fleetpulse.llm.words import distinct_sorted, shingle_hashes, word_hashes

_CELL_BITS = 20
_HOT = np.uint32(0xFFFFFFFF)
_CHUNK_BYTES = 8 << 20
_BLOCK_BYTES = 16 << 20
_FEW_PAIRS = 2000


def _shingle_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Document ids, distinct shingles and offsets, for about 8 MB of text at a time."""
    for batch in batches:
        lengths = np.array([len(t.as_buffer()) if t.is_valid else 0 for t in batch.column(1).cast(pa.binary())])
        cuts = np.flatnonzero(np.diff(np.cumsum(lengths) // _CHUNK_BYTES)) + 1
        for begin, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            if end > begin:
                part = batch.slice(begin, end - begin)
                words, starts = word_hashes(part.column(1))
                yield part.column(0), *distinct_sorted(*shingle_hashes(words, starts, size))


def frequent_cells(docs: DataFrame, size: int, least_docs: int = 1000, share: float = 1 / 256) -> np.ndarray:
    """Which cells of a fixed-size count table hold shingles of very many documents.

    A shingle in more than ``share`` of all documents (and over ``least_docs``) always falls in such a
    cell. Tasks report only cells that could matter, and at most the whole table reaches the driver.
    """
    share = max(share, least_docs / max(docs.count(), 1))  # a task's own limit, however few documents it has

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, n_docs = np.zeros(1 << _CELL_BITS, np.int64), 0
        for ids, shingles, _ in _shingle_sets(batches, size):
            cells += np.bincount((shingles >> np.uint64(64 - _CELL_BITS)).astype(np.int64), minlength=len(cells))
            n_docs += len(ids)
        some = np.flatnonzero(cells > n_docs * share / 2)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(some, -1)), pa.array(np.append(cells[some], n_docs))], ["cell", "n"]
        )

    cells = docs.select("doc_id", "text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    found = {r.cell: r.n for r in cells.filter((F.col("n") > least_docs / 2) | (F.col("cell") < 0)).collect()}
    limit = max(least_docs, found.pop(-1, 0) * share) / 2
    hot = np.zeros(1 << _CELL_BITS, bool)
    hot[[cell for cell, n in found.items() if n > limit]] = True
    return hot


def shared_shingles(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, shared, n_prefix`` for every document.

    ``shared`` has the document's shingles that other documents hold too, in the common order, as
    packed 64-bit numbers; ``n_prefix`` of them are in its prefix. Documents that cannot link have
    null and 0.
    """
    spark = docs.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot = spark.sparkContext.broadcast(np.packbits(frequent_cells(docs, size)))
    packed = "base long, docs binary, shingles binary, counts binary"

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_hot = np.unpackbits(hot.value).astype(bool)
        base = TaskContext.get().partitionId() << 32
        for ids, shingles, offsets in _shingle_sets(batches, size):
            sizes = np.diff(offsets)
            owner = np.repeat(np.arange(len(sizes), dtype=np.uint32), sizes)
            bucket = (shingles % np.uint64(buckets)).astype(np.int32)
            passing = is_hot[(shingles >> np.uint64(64 - _CELL_BITS)).astype(np.int64)]
            bucket[passing] = -1 - base % buckets
            order = np.argsort(bucket, kind="stable")
            bucket, owner, shingles = bucket[order], owner[order], shingles[order]
            cuts = np.flatnonzero(np.diff(bucket)) + 1
            spans = [(a, b) for a, b in zip([0, *cuts], [*cuts, len(bucket)]) if b > a]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([-1 - base % buckets, *(int(bucket[a]) for a, _ in spans)], pa.int32()),
                    pa.array([base] * (1 + len(spans)), pa.int64()),
                    pa.array([ids.to_numpy().tobytes(), *(owner[a:b].tobytes() for a, b in spans)], pa.binary()),
                    pa.array([sizes.tobytes(), *(shingles[a:b].tobytes() for a, b in spans)], pa.binary()),
                    pa.array([b"ids", *[None] * len(spans)], pa.binary()),
                ],
                ["bucket", "base", "docs", "shingles", "counts"],
            )
            base += 1

    def count(table: pa.Table) -> pa.Table:
        if table["bucket"][0].as_py() < 0:  # document ids and frequent shingles only pass
            marks = [
                mark or np.full(len(s) // 8, _HOT).tobytes()
                for mark, s in zip(table["counts"].to_pylist(), table["shingles"].to_pylist())
            ]
            return table.drop(["bucket", "counts"]).append_column("counts", pa.array(marks, pa.binary()))
        docs = np.concatenate([np.frombuffer(d, np.uint32) for d in table["docs"].to_pylist()])
        parts = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        base = np.repeat(table["base"].to_numpy(), [len(p) for p in parts])
        shingles = np.concatenate(parts)
        order = np.argsort(shingles)
        ordered = shingles[order]
        heads = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        times = np.diff(np.append(heads, len(ordered)))
        counts = np.repeat(times, times)
        order, counts = order[counts > 1], counts[counts > 1].astype(np.uint32)
        by_base = np.argsort(base[order], kind="stable")
        order, counts = order[by_base], counts[by_base]
        cuts = np.flatnonzero(np.diff(base[order])) + 1
        spans = [(a, b) for a, b in zip([0, *cuts], [*cuts, len(order)]) if b > a]
        return pa.table(
            {
                "base": pa.array([int(base[order[a]]) for a, _ in spans], pa.int64()),
                "docs": pa.array([docs[order[a:b]].tobytes() for a, b in spans], pa.binary()),
                "shingles": pa.array([shingles[order[a:b]].tobytes() for a, b in spans], pa.binary()),
                "counts": pa.array([counts[a:b].tobytes() for a, b in spans], pa.binary()),
            }
        )

    def gather(table: pa.Table) -> pa.Table:
        rows = list(zip(*(table[c].to_pylist() for c in ("docs", "shingles", "counts"))))
        ids, sizes = next((np.frombuffer(d, np.int64), np.frombuffer(s, np.int64)) for d, s, c in rows if c == b"ids")
        found = [r for r in rows if r[2] != b"ids"]
        owner = np.frombuffer(b"".join(r[0] for r in found), np.uint32)
        shingles = np.frombuffer(b"".join(r[1] for r in found), np.uint64)
        counts = np.frombuffer(b"".join(r[2] for r in found), np.uint32)
        order = np.lexsort((shingles, counts, owner))
        shingles = shingles[order]
        shared = np.bincount(owner, minlength=len(ids))
        ends = np.cumsum(shared)
        prefix = sizes - (percent * sizes + 99) // 100 + 1  # one of so many first shingles is shared
        in_prefix = np.where(sizes > 0, np.clip(prefix - (sizes - shared), 0, shared), 0)
        return pa.table(
            {
                "doc_id": pa.array(ids),
                "n_shingles": pa.array(sizes),
                "shared": pa.array(
                    [shingles[e - n : e].tobytes() if p else None for e, n, p in zip(ends, shared, in_prefix)], pa.binary()
                ),
                "n_prefix": pa.array(in_prefix.astype(np.int32)),
            }
        )

    return (
        docs.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(deal, f"bucket int, {packed}")
        .groupBy("bucket")
        .applyInArrow(count, packed)
        .groupBy("base")
        .applyInArrow(gather, "doc_id long, n_shingles long, shared binary, n_prefix int")
    )


def _verified(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose similarity reaches ``percent``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (
                [np.frombuffer(s, np.uint64) for s in batch.column(c).to_pylist()] for c in ("left", "right")
            )
            sizes = batch.column("total").to_pylist()
            linked = []
            for x, y, total in zip(left, right, sizes):
                both = np.concatenate((x, y))
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                linked.append(100 * common >= percent * (total - common))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    side = classes.select("class", "shared", "n_shingles")
    first = side.toDF("a", "left", "n_a")
    second = side.toDF("b", "right", "n_b")
    return (
        pairs.join(first, "a").join(second, "b").select("a", "b", "left", "right", (F.col("n_a") + F.col("n_b")).alias("total"))
        .mapInArrow(compare, "a long, b long")
    )


def _links_between_parts(placed: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between classes that share a prefix shingle but are in different parts.

    Of a shingle's classes, those in its largest part need no comparison among themselves; all others
    meet every class of the shingle. Where that makes few pairs, distinct pairs are compared. Shingles
    with more than ``_FEW_PAIRS`` are compared in blocks of about ``_BLOCK_BYTES``, which return links
    that connect their parts instead of all pairs.
    """
    sized = placed.join(classes.select("class", F.length("shared").alias("bytes")), "class")
    parts = sized.groupBy("token", "part").agg(F.count("*").alias("size"), F.sum("bytes").alias("bytes"))

    def blocks(size: Column) -> Column:
        return F.greatest(F.ceil(size / _BLOCK_BYTES), F.lit(1))

    main = F.max_by(F.struct("part", "bytes", "size"), "size").alias("main")
    all_rows, all_bytes, others = F.col("size"), F.col("bytes"), F.col("size") - F.col("main.size")
    open_tokens = stored(
        parts.groupBy("token")
        .agg(main, F.sum("bytes").alias("bytes"), F.sum("size").alias("size"), F.count("*").alias("parts"))
        .filter("parts > 1")
        .select(
            "token",
            F.col("main.part").alias("main"),
            blocks(all_bytes).alias("ys"),
            blocks(all_bytes - F.col("main.bytes")).alias("xs"),
            (others * all_rows <= _FEW_PAIRS).alias("few"),
        ),
        "open-shingles",
    )
    few = placed.join(open_tokens.filter("few").select("token", "main"), "token")
    left, right = few.filter("part != main").alias("x"), few.alias("y")
    needed = F.ceil(percent * (F.col("x.n") + F.col("y.n")) / (100 + percent))
    pairs = left.join(
        right,
        (F.col("x.token") == F.col("y.token"))
        & (F.col("x.part") != F.col("y.part"))
        & ((F.col("y.part") == F.col("y.main")) | (F.col("x.class") < F.col("y.class")))
        & (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n"))
        & (F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at")) >= needed),
    ).select(F.least("x.class", "y.class").alias("a"), F.greatest("x.class", "y.class").alias("b"))
    close = _verified(pairs.distinct(), classes, percent)

    rows = placed.join(open_tokens.filter("NOT few"), "token")
    own = F.xxhash64("class")
    tail = ["class", "n", "at", "part"]
    x = rows.filter("part != main").select(
        "token", F.pmod(own, "xs").alias("i"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("ys") - 1)).alias("j"), F.lit(True).alias("is_x"), *tail
    )
    y = rows.select(
        "token", F.explode(F.sequence(F.lit(0).cast("long"), F.col("xs") - 1)).alias("i"), F.pmod(own, "ys").alias("j"), F.lit(False).alias("is_x"), *tail
    )

    def compare(table: pa.Table) -> pa.Table:
        is_x, names, n, at, part = (table[c].to_numpy() for c in ("is_x", "class", "n", "at", "part"))
        sets = [np.frombuffer(s, np.uint64) for s in table["shared"].to_pylist()]
        part, links = part.copy(), []
        others = np.flatnonzero(~is_x)
        for k in np.flatnonzero(is_x):
            total = n[others] + n[k]
            needed = -(-percent * total // (100 + percent))
            able = (part[others] != part[k]) & (np.minimum(n[others] - at[others], n[k] - at[k]) >= needed)
            able &= np.minimum(n[others], n[k]) * 100 >= percent * np.maximum(n[others], n[k])
            near = others[able]
            if len(near):
                mine, theirs = np.sort(sets[k]), np.concatenate([sets[o] for o in near])
                found = mine[np.minimum(np.searchsorted(mine, theirs), len(mine) - 1)] == theirs
                common = np.add.reduceat(found.astype(np.int64), np.cumsum([0, *(len(sets[o]) for o in near[:-1])]))
                for o in near[100 * common >= percent * (total[able] - common)]:
                    if part[o] != part[k]:
                        links.append((names[k], names[o]))
                        part[part == part[o]] = part[k]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    met = x.union(y).join(classes.select("class", "shared"), "class").groupBy("token", "i", "j")
    return close.union(met.applyInArrow(compare, "a long, b long").distinct())


def _unlinked(docs: DataFrame, size: int) -> DataFrame:
    """Rows of :func:`near_copy_components` for documents without an id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, offsets in _shingle_sets(batches, size):
            none = pa.nulls(len(ids), pa.int64())
            yield pa.RecordBatch.from_arrays([none, pa.array(np.diff(offsets)), none], ["doc_id", "n_shingles", "component_id"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_shingles long, component_id long")


def near_copy_components(docs: DataFrame, size: int = 5, percent: int = 80, leaders: int = 4) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Documents link when 100 x common shingles >= ``percent`` x all shingles of both; the component is
    the smallest ``doc_id`` reachable by links. A text with fewer than ``size`` words has them all as
    its one shingle; texts without words, and null texts, link with nothing. Documents whose ``doc_id``
    is null link with nothing either and have a null component. Rows with one ``doc_id``, an integer,
    are one document.
    """
    nameless = _unlinked(docs.filter(F.col("doc_id").isNull()), size)
    docs = docs.filter(F.col("doc_id").isNotNull())
    sets = stored(shared_shingles(docs, size, percent), "shingle-sets")
    able = sets.filter("n_prefix > 0")
    # only a set whose shingles are all shared can have an equal one
    whole = F.length("shared") == 8 * F.col("n_shingles")
    key = F.when(whole, F.sha2("shared", 256)).otherwise(F.col("doc_id").cast("string"))
    members = able.select("doc_id", key.alias("key"))
    firsts = members.groupBy("key").agg(F.min("doc_id").alias("class"))
    classes = stored(
        able.join(firsts.select("class"), F.col("doc_id") == F.col("class"), "left_semi")
        .withColumnRenamed("doc_id", "class")
        .distinct(),  # of repeated rows
        "classes",
    )

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, sizes, shared, counts = (batch.column(c).to_pylist() for c in ("class", "n_shingles", "shared", "n_prefix"))
            tokens = [np.frombuffer(s, np.int64, n) for s, n in zip(shared, counts)]
            alone = [n - len(s) // 8 for n, s in zip(sizes, shared)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate(tokens) if tokens else [], pa.int64()),
                    pa.array(np.repeat(names, counts), pa.int64()),
                    pa.array(np.repeat(sizes, counts), pa.int64()),
                    pa.array(np.concatenate([np.arange(a, a + c) for a, c in zip(alone, counts)]) if tokens else [], pa.int64()),
                    pa.array(np.repeat([xxhash.xxh64_intdigest(s[: 8 * c]) >> 1 for s, c in zip(shared, counts)], counts), pa.int64()),
                ],
                ["token", "class", "n", "at", "prefix"],
            )

    tokens = stored(
        classes.mapInArrow(prefixes, "token long, class long, n long, at long, prefix long"), "prefix-shingles"
    )
    groups = tokens.groupBy("token", "n", "prefix").agg(F.min("class").alias("head"))
    picks = [F.min_by("head", F.xxhash64("head", F.lit(i))).alias(f"leader{i}") for i in range(leaders)]
    led = groups.groupBy("token").agg(F.count("*").alias("heads"), F.array_distinct(F.array(*picks)).alias("leaders"))
    to_head = tokens.join(groups, ["token", "n", "prefix"]).select(F.col("class").alias("x"), F.col("head").alias("y"))
    to_leader = tokens.join(led.filter("heads > 1"), "token").select(F.col("class").alias("x"), F.explode("leaders").alias("y"))
    near = F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")
    stars = to_head.union(to_leader).filter("x != y").select(*near).distinct()
    links = stored(_verified(stars, classes, percent), "leader-links")
    merged = stored(connected_components(links), "merged-classes")

    placed = stored(
        tokens.join(merged, F.col("class") == F.col("node"), "left").select(
            "token", "class", "n", "at", F.coalesce("component", "class").alias("part")
        ),
        "placed-classes",
    )
    more = stored(_links_between_parts(placed, classes, percent), "late-links")
    copies = members.join(firsts, "key").filter("doc_id != class").select(F.col("doc_id").alias("a"), F.col("class").alias("b"))
    found = connected_components(links.union(more).union(copies))
    linked = sets.join(found, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
    return linked.union(nameless)
