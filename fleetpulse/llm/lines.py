"""Dropping lines that many documents share, such as boilerplate, licences and navigation.

Only digests of long lines are shuffled: range-partitioned by digest and sorted by document (largest
first) and position, each partition is one stream in which a digest's first document is the one that
keeps its lines. A digest may span partitions; its ends are then settled by one summary row for each.
The result is a compressed bitmap of dropped lines for each document that loses any, never text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.storage import stored

_BLANKS = " \t\n\x0b\x0c\r"
_DROP, _OPEN, _SUMMARY = 0, 1, 2


def line_digests(docs: DataFrame, min_chars: int = 40) -> DataFrame:
    """``digest, doc_id, position`` of every line whose key has at least ``min_chars`` code points.

    The key is the line without white space at its ends and with A-Z lower-cased.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, owners, places = [], [], []
            for owner, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for place, line in enumerate((text.as_py() or "").split("\n")):
                    if len(line) >= min_chars and len(line := line.strip(_BLANKS)) >= min_chars:
                        found.append(xxhash.xxh3_128_digest(line.encode("utf-8", "replace").lower()))
                        owners.append(owner)
                        places.append(place)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.binary()), pa.array(owners, pa.int64()), pa.array(places, pa.int32())],
                ["digest", "doc_id", "position"],
            )

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digest, "digest binary, doc_id long, position int"
    )
    return stored(found, "line-digests")  # range partitioning reads it twice


def dropped_lines(lines: DataFrame, min_docs: int = 5) -> DataFrame:
    """``doc_id, position`` of lines whose digest is in ``min_docs`` documents, but for the largest doc_id."""

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # run: the current digest, its first document, its documents so far, and its undecided lines
        digest, keeper, last, n_docs, waiting, first = None, None, None, 0, [], True

        def closing() -> tuple:
            return digest, keeper, n_docs, _SUMMARY

        for batch in batches:
            out = []
            for new, doc, place in zip(*(c.to_pylist() for c in batch.columns)):
                if new != digest:
                    if digest is not None and first:
                        out.append(closing())
                        first = False
                    digest, keeper, last, n_docs, waiting = new, doc, None, 0, []
                if doc != last:
                    last, n_docs = doc, n_docs + 1
                if first:  # may have begun in the partition before
                    out.append((digest, doc, place, _OPEN))
                elif doc != keeper:
                    if n_docs >= min_docs:
                        out += [(digest, *line, _DROP) for line in waiting]
                        out.append((digest, doc, place, _DROP))
                        waiting = []
                    else:
                        waiting.append((doc, place))
            yield _decisions(out)
        if digest is not None:  # may go on in the next partition
            yield _decisions([closing(), *((digest, *line, _OPEN) for line in waiting)])

    found = stored(
        lines.repartitionByRange("digest", F.desc("doc_id"))
        .sortWithinPartitions("digest", F.desc("doc_id"), "position")
        .mapInArrow(stream, "digest binary, doc_id long, number long, kind int"),
        "line-decisions",
    )
    ends = (
        found.filter(F.col("kind") == _SUMMARY)
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keeper"), F.sum("number").alias("n_docs"))
        .filter(F.col("n_docs") >= min_docs)
    )  # at most two digests for each partition
    late = found.filter(F.col("kind") == _OPEN).join(F.broadcast(ends), "digest").filter("doc_id != keeper")
    return (
        found.filter(F.col("kind") == _DROP)
        .select("doc_id", "number")
        .union(late.select("doc_id", "number"))
        .select("doc_id", F.col("number").cast("int").alias("position"))
    )


def _decisions(rows: list[tuple]) -> pa.RecordBatch:
    digests, docs, numbers, kinds = zip(*rows) if rows else ((), (), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(digests, pa.binary()), pa.array(docs, pa.int64()), pa.array(numbers, pa.int64()), pa.array(kinds, pa.int32())],
        ["digest", "doc_id", "number", "kind"],
    )


def drop_bitmaps(dropped: DataFrame) -> DataFrame:
    """One zlib-compressed bitmap for each document that loses lines: bit i is set when line i goes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = []
            for places in batch.column(1).to_pylist():
                bits = np.zeros(max(places) + 1, bool)
                bits[places] = True
                maps.append(zlib.compress(np.packbits(bits).tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(maps, pa.binary())], ["doc_id", "dropped"])

    places = dropped.groupBy("doc_id").agg(F.collect_list("position").alias("places"))
    return places.mapInArrow(pack, "doc_id long, dropped binary")


def _kept_lines(text: str, bitmap: bytes | None) -> tuple[list[str], int]:
    """The lines that stay, and how many there were."""
    lines = text.split("\n")
    if bitmap is None:
        return lines, len(lines)
    gone = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
    return [line for i, line in enumerate(lines) if i >= len(gone) or not gone[i]], len(lines)


def without_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Remove from every text the long lines that at least ``min_docs`` documents hold.

    The document with the largest ``doc_id`` keeps them. Adds ``n_lines`` (before) and ``n_dropped``, in
    place of columns with these names; all other columns stay.
    A null text is one empty line and becomes empty; rows with an equal ``doc_id`` count as one
    document and lose the same line numbers; documents without a ``doc_id`` lose nothing.
    """
    known = docs.filter(F.col("doc_id").isNotNull())
    base = docs.drop("n_lines", "n_dropped")
    own = "_" * max(map(len, base.columns)) + "dropped"  # longer than any column of the documents
    bitmaps = drop_bitmaps(dropped_lines(line_digests(known, min_chars), min_docs)).withColumnRenamed("dropped", own)
    names = [*base.columns, "n_lines", "n_dropped"]
    text_at = base.columns.index("text")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, gone = [], [], []
            for text, bitmap in zip(batch.column(text_at), batch.column(batch.num_columns - 1)):
                lines, count = _kept_lines(text.as_py() or "", bitmap.as_py())
                texts.append("\n".join(lines))
                before.append(count)
                gone.append(count - len(lines))
            columns = list(batch.columns[:-1])
            columns[text_at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(before, pa.int64()), pa.array(gone, pa.int64())], names)

    # bitmaps grow with the corpus, so they are never broadcast
    joined = base.join(bitmaps.hint("merge"), "doc_id", "left").select(*base.columns, own)
    return joined.mapInArrow(apply, base.schema.add("n_lines", "long").add("n_dropped", "long"))
