"""Near copies among embedding vectors by Euclidean (p-stable) hashing and exact cosines.

Every normalised vector is projected on random Gaussian directions, and the projections, shifted and
cut into steps of equal width, are its bucket in each of several tables. Vectors that share a bucket
are compared exactly. A pair counts in the first table where it meets, so that links are counted
once. Equal vectors are one with a weight, and large buckets are split into pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.components import connected_components
from fleetpulse.llm.storage import stored

_BLOCK = 1500


def bucket_keys(vectors: np.ndarray, tables: int, projections: int, width: float, seed: int) -> np.ndarray:
    """Bucket of every normalised vector in every table."""
    draw = np.random.Generator(np.random.PCG64([seed, vectors.shape[1]]))
    directions = draw.standard_normal((vectors.shape[1], tables * projections))
    shifts = draw.uniform(0, width, tables * projections)
    steps = np.floor((vectors @ directions + shifts) / width).astype(np.int64)
    factors = draw.integers(1, 1 << 62, projections) * 2 + 1
    return (steps.reshape(len(vectors), tables, projections) * factors).sum(axis=2)


def _usable(column: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Rows with a finite, non-zero vector, and those vectors with length 1."""
    rows, vectors = [], []
    for i, values in enumerate(column):
        values = values.values
        if values is not None and len(values) and not values.null_count:
            vector = values.to_numpy(zero_copy_only=False).astype(np.float64)
            if np.isfinite(vector).all() and (top := np.abs(vector).max()) > 0:
                vector = vector / top
                rows.append(i)
                vectors.append(vector / np.sqrt(vector @ vector))
    return np.array(rows, np.int64), vectors


def near_vector_links(
    embeddings: DataFrame,
    least_cosine: float = 0.9,
    tables: int = 24,
    projections: int = 8,
    width: float = 1.8,
    seed: int = 5,
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every vector of ``embeddings`` (``vec_id, embedding``).

    ``n_links`` other vectors were found with a cosine of at least ``least_cosine``; the component is
    the smallest ``vec_id`` reachable by such links, and that vector is kept. Null, empty and zero
    vectors, and those with null or non-finite components, link with nothing; vectors of different
    lengths never link. The default tables find a pair at the limit with a probability above 0.95.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, vectors = _usable(batch.column(1))
            keys: list = [None] * len(rows)
            for length in {len(v) for v in vectors}:
                of = [i for i, v in enumerate(vectors) if len(v) == length]
                for i, row in zip(of, bucket_keys(np.array([vectors[i] for i in of]), tables, projections, width, seed)):
                    keys[i] = row.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array([v.tobytes() for v in vectors], pa.binary()), pa.array(keys, pa.binary())],
                ["vec_id", "vector", "keys"],
            )

    source = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    usable = stored(source.mapInArrow(hashed, "vec_id long, vector binary, keys binary"), "hashed-vectors")
    named = usable.withColumn("same", F.sha2("vector", 256))
    classes = stored(
        named.groupBy("same").agg(
            F.min("vec_id").alias("class"), F.count("*").alias("weight"), F.first("vector").alias("vector"), F.first("keys").alias("keys")
        ),
        "vector-classes",
    )

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.array([np.frombuffer(k, np.int64) for k in batch.column(1).to_pylist()]).reshape(-1, tables)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(batch.column(0).to_numpy(), tables)),
                    pa.array(np.tile(np.arange(tables, dtype=np.int32), len(keys))),
                    pa.array(keys.ravel()),
                ],
                ["class", "table", "key"],
            )

    entries = classes.select("class", "keys").mapInArrow(spread, "class long, table int, key long")
    sizes = entries.groupBy("table", "key").agg(F.count("*").alias("size")).filter("size > 1")
    blocks = F.ceil(F.col("size") / _BLOCK)
    own = F.pmod(F.xxhash64("class"), blocks)
    met = (
        entries.join(sizes, ["table", "key"])
        .select("class", "table", "key", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
        .select("class", "table", "key", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )

    def compare(table: pa.Table) -> pa.Table:
        number = table["table"][0].as_py()
        names, weight, own = (table[c].to_numpy() for c in ("class", "weight", "own"))
        vectors = [np.frombuffer(v) for v in table["vector"].to_pylist()]
        length = np.array([len(v) for v in vectors])
        keys = np.array([np.frombuffer(k, np.int64) for k in table["keys"].to_pylist()])
        n, labels = np.zeros(len(names), np.int64), np.arange(len(names))
        i, j = table["i"][0].as_py(), table["j"][0].as_py()
        for size in np.unique(length):
            of = np.flatnonzero(length == size)
            matrix = np.array([vectors[k] for k in of])
            near = matrix @ matrix.T >= least_cosine
            np.fill_diagonal(near, False)
            if i != j:  # pairs within a block are compared where it meets itself
                near &= own[of][:, None] != own[of][None, :]
            for earlier in range(number):
                near &= keys[of, earlier][:, None] != keys[of, earlier][None, :]
            n[of] = near @ weight[of]
            mark = np.arange(len(of))
            while near.any():
                least = np.minimum(mark, np.where(near, mark[None, :], len(of)).min(axis=1))
                if (least == mark).all():
                    break
                mark = least
            labels[of] = of[mark]
        some = np.flatnonzero(n)
        return pa.table({"a": names[some], "b": names[labels[some]], "n": n[some]})

    links = stored(
        met.join(classes.select("class", "weight", "vector", "keys"), "class")
        .groupBy("table", "key", "i", "j")
        .applyInArrow(compare, "a long, b long, n long"),
        "vector-links",
    )
    counts = links.groupBy(F.col("a").alias("class")).agg(F.sum("n").alias("n"))
    parts = connected_components(links.select("a", "b"))
    found = (
        classes.select("same", "class", "weight")
        .join(counts, "class", "left")
        .join(parts, F.col("class") == F.col("node"), "left")
        .select("same", (F.col("weight") - 1 + F.coalesce("n", F.lit(0))).alias("n"), F.coalesce("component", "class").alias("part"))
    )
    linked = named.select("vec_id", "same").join(found, "same").select(F.col("vec_id").alias("id"), "n", "part")
    component = F.coalesce("part", "vec_id")
    return source.join(linked, F.col("vec_id") == F.col("id"), "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )
