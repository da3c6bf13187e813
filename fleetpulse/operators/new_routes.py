"""Routes that vehicles drive again and again but that no label covers yet.

Two journeys are linked when all four end-point coordinates are close, and a route is whatever hangs
together by links. Pairs of journeys are never listed: the coordinates are cut into cells as wide as the
limit, so that all journeys of a cell are linked, and only neighbouring cells have to be compared. For
that, the outermost journeys of each cell are enough, since some pair is close if and only if some pair
of outermost journeys is.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.components import connected_components
from fleetpulse.operators.routes import COORDINATES, UNKNOWN

# Tasks receive this module's functions by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CELL = ["c0", "c1", "c2", "c3"]
_PLACE = ["x0", "x1", "x2", "x3"]
_DIGITS = 6


def outermost(points: np.ndarray) -> np.ndarray:
    """The rows of ``points`` than which no other lies further out in some diagonal direction."""
    points = np.unique(points, axis=0)
    kept = np.zeros(len(points), bool)
    for signs in np.ndindex(*[2] * points.shape[1]):
        turned = points * (2 * np.array(signs) - 1)
        left = np.argsort(-turned.sum(axis=1), kind="stable")
        while len(left):  # the one with the largest sum is never inside another
            kept[left[0]] = True
            left = left[(turned[left] > turned[left[0]]).any(axis=1)]
    return points[kept]


def _outermost_of_cells(table: pa.Table) -> pa.Table:
    cells = np.column_stack([table[c].to_numpy() for c in _CELL])
    points = np.column_stack([table[x].to_numpy() for x in _PLACE])
    found, of = np.unique(cells, axis=0, return_inverse=True)
    order = np.argsort(of.ravel(), kind="stable")
    parts = np.split(points[order], np.flatnonzero(np.diff(of.ravel()[order])) + 1)
    outer = [outermost(part) for part in parts] if len(points) else []
    rows = np.hstack([np.repeat(found, [len(o) for o in outer], axis=0), np.concatenate(outer)]) if outer else np.empty((0, 8), np.int64)
    return pa.table({name: pa.array(column, pa.int64()) for name, column in zip([*_CELL, *_PLACE], rows.T)})


def _linked_cells(places: DataFrame, limit: int) -> DataFrame:
    """Pairs of neighbouring cells that hold two journeys within ``limit`` of each other."""

    def in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _outermost_of_cells(pa.Table.from_batches([batch])).to_batches()

    columns = ", ".join(f"{name} long" for name in [*_CELL, *_PLACE])
    # first within each batch, so that a cell with very many journeys is small when it comes together
    outer = places.select(*_CELL, *_PLACE).mapInArrow(in_batches, columns).groupBy(*_CELL).applyInArrow(_outermost_of_cells, columns)
    outer = outer.withColumn("cell", F.array(*_CELL)).checkpoint()
    cells = outer.select("cell").distinct()
    steps = [s for s in np.ndindex(3, 3, 3, 3) if s > (1, 1, 1, 1)]  # half of all neighbours: each pair once
    offsets = F.array(*[F.array(*[F.lit(int(v) - 1) for v in step]) for step in steps])
    near = cells.select("cell", F.explode(offsets).alias("step")).select(
        F.col("cell").alias("a"), F.zip_with("cell", "step", lambda c, s: c + s).alias("b")
    )
    near = near.join(cells, near.b == cells.cell, "left_semi")
    one = outer.select(F.col("cell").alias("a"), *[F.col(x).alias(f"a{x}") for x in _PLACE])
    two = outer.select(F.col("cell").alias("b"), *[F.col(x).alias(f"b{x}") for x in _PLACE])
    close = near.join(one, "a").join(two, "b")
    for x in _PLACE:
        close = close.where(F.abs(F.col(f"a{x}") - F.col(f"b{x}")) <= limit)
    return close.select("a", "b").distinct()


def new_route_candidates(journeys: DataFrame, limit: float = 0.002) -> DataFrame:
    """Routes of at least two journeys of which none has a route label.

    Journeys are linked when each end-point coordinate, rounded to six decimals, differs by at most
    ``limit`` degrees; those with a null or non-finite coordinate are left out. ``route_id`` is the
    smallest journey id; the coordinates are means. Give stored journeys without their repeats.
    """
    width = round(limit * 10**_DIGITS)
    whole = [(F.col(c).cast(f"decimal(20,{_DIGITS})") * 10**_DIGITS).cast("long") for c in COORDINATES]
    usable = F.lit(True)
    for c in COORDINATES:
        usable = usable & (F.abs(c) < 1e6)
    places = journeys.where(usable).withColumns(dict(zip(_PLACE, whole)))
    places = places.withColumns({c: F.expr(f"{x} div {width} - if({x} % {width} < 0, 1, 0)") for c, x in zip(_CELL, _PLACE)})
    cells = places.select(F.array(*_CELL).alias("node"))
    parts = connected_components(cells, _linked_cells(places, width))
    unnamed = F.coalesce(F.col("label"), F.lit("")).isin("", UNKNOWN)
    routes = places.join(parts, F.array(*_CELL) == parts.node).groupBy("component").agg(
        F.min("id").alias("route_id"),
        F.count("*").alias("journeys"),
        F.countDistinct("device_id").alias("devices"),
        *[F.avg(c).alias(c) for c in COORDINATES],
        F.bool_and(unnamed).alias("_unnamed"),
    )
    return routes.where("_unnamed and journeys > 1").drop("component", "_unnamed")
