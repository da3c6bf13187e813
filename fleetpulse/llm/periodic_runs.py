"""Stretches of words that repeat with a period, such as a sentence said over and over.

A run has at least four periods. Within one, the minima of word-group hashes over sliding windows come
back after exactly one period, so two equal minima at that distance seed a run, which is then extended
word by word. Word groups and windows double from scale to scale, each finding the periods from its
window's length up to twice that. Periods shorter than the first window are found by comparing all words
at that distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetpulse.llm.words import mix

_LEAST_PERIODS = 4  # the seeds' word groups and windows fit in a run only if it has that many
_LEAST_WORDS = 6
_FIRST_WINDOW = 8
_BATCH_BYTES = 1 << 21
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_FOUND = "runs array<struct<start:long,length:long,period:long>>, collapsed string"


def _short_periods(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Runs with periods below the first window, also when a smaller period fits them too."""
    for period in range(1, min(_FIRST_WINDOW, len(words))):
        same = np.flatnonzero(words[period:] == words[:-period])
        if len(same):
            cuts = np.flatnonzero(np.diff(same) > 1)
            first, last = same[np.append(0, cuts + 1)], same[np.append(cuts, len(same) - 1)]
            length = last - first + 1 + period
            for i in np.flatnonzero(length >= max(_LEAST_WORDS, _LEAST_PERIODS * period)):
                yield int(first[i]), int(length[i]), period


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Places whose value is the least of a window of ``width`` values that holds them."""

    def sliding(a: np.ndarray, best: np.ufunc, fill: int) -> np.ndarray:
        blocks = np.pad(a, (0, -len(a) % width), constant_values=fill).reshape(-1, width)
        ahead = best.accumulate(blocks, axis=1).ravel()
        back = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        return best(back[: len(a) - width + 1], ahead[width - 1 : len(a)])

    top = np.iinfo(np.uint64).max
    least = sliding(values, np.minimum, top)
    around = np.concatenate((np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)))
    return np.flatnonzero(sliding(around, np.maximum, 0) == values)


def _equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """Number of equal words at the beginning of both."""
    at, step, end = 0, 64, min(len(a), len(b))
    while at < end:
        other = a[at : min(at + step, end)] != b[at : min(at + step, end)]
        if other.any():
            return at + int(other.argmax())
        at, step = at + step, 2 * step
    return end


def _long_periods(words: np.ndarray, owner_length: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Runs found from equal window minima. ``owner_length`` is the length of each word's text."""
    places, hashes, group = np.arange(len(words)), mix(words.view(np.uint64)), 1
    window = _FIRST_WINDOW
    while True:
        able = owner_length[places[: len(hashes)]] >= _LEAST_PERIODS * window
        if 2 * np.count_nonzero(able) < len(hashes):  # texts too short for this scale go
            places, hashes = places[: len(hashes)][able], hashes[able]
        while group < 2 * window:
            if len(hashes) <= group:
                return
            hashes, group = mix(hashes[:-group] * _FACTOR + hashes[group:]), 2 * group
        if len(hashes) < window:
            return
        minima = _window_minima(hashes, window)
        order = np.argsort(hashes[minima], kind="stable")
        at, value = places[minima[order]], hashes[minima[order]]
        distance = np.diff(at)
        seeds = np.flatnonzero((value[1:] == value[:-1]) & (distance >= window) & (distance < 2 * window))
        at, distance = at[seeds], distance[seeds]
        order = np.lexsort((at, distance))
        seen, end = 0, 0
        for place, period in zip(at[order].tolist(), distance[order].tolist()):
            if period == seen and place < end - period:
                continue  # inside the run that an earlier seed gave
            back = _equal_words(words[:place][::-1], words[: place + period][::-1])
            seen, end = period, place + period + _equal_words(words[place:], words[place + period :])
            if end - (place - back) >= _LEAST_PERIODS * period:
                yield place - back, end - (place - back), period
        window *= 2


def find_runs(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Runs of all texts, given as word lists: rows of start, length and period, and each text's first row.

    Starts count from the text's first word; rows are in order of text, start and period.
    """
    sizes = np.array([len(words) for words in texts], np.int64)
    heads = np.concatenate(([0], np.cumsum(sizes + 1)))
    flat = [word for words in texts for word in words]
    numbers = dict(zip(flat, range(len(flat))))
    # between texts stands a number that no word has, so no run crosses them
    words = -1 - np.arange(heads[-1])
    inner = np.ones(heads[-1], bool)
    inner[heads[1:] - 1] = False
    words[inner] = np.fromiter(map(numbers.__getitem__, flat), np.int64, len(flat))
    found = [*_short_periods(words), *_long_periods(words, np.repeat(sizes, sizes + 1))]
    runs = np.array(found, np.int64).reshape(-1, 3)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    smallest = np.ones(len(runs), bool)
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[smallest]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    bounds = np.searchsorted(runs[:, 0], heads)
    runs[:, 0] -= np.repeat(heads[:-1], np.diff(bounds))
    return runs, bounds


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words that no run repeats, joined by one space."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key, runs, collapsed`` for every row of ``docs`` (the key column and ``text``).

    Words are what stands between ``[\\x20\\x09-\\x0D]`` characters, numbered from 0. A run is a stretch
    of at least six words and four times its smallest period that no neighbouring word continues; ``runs``
    lists them by start and period. ``collapsed`` keeps of each run its first period only, and joins the
    words that are left by one space. Null and empty texts have no runs and collapse to an empty text.
    Rows with equal keys are told apart by nothing but their order; other columns are not carried.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = batch.column(1).cast(pa.binary())
            sizes = np.concatenate(([0], np.cumsum(pc.fill_null(pc.binary_length(contents), 0).to_numpy())))
            at = 0
            while at < batch.num_rows:  # about as many bytes at a time, whatever the texts' lengths
                until = max(int(np.searchsorted(sizes[1:], sizes[at] + _BATCH_BYTES, "right")), at + 1)
                texts = [(text or b"").split() for text in contents.slice(at, until - at).to_pylist()]
                runs, bounds = find_runs(texts)
                rows = pa.StructArray.from_arrays([pa.array(column) for column in runs.T], ["start", "length", "period"])
                kept = [_collapsed(words, runs[a:b]) for words, a, b in zip(texts, bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, until - at),
                        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows),
                        pa.array(kept, pa.binary()).cast(pa.string()),
                    ],
                    [key, "runs", "collapsed"],
                )
                at = until

    schema = StructType([docs.schema[key], *StructType.fromDDL(_FOUND).fields])
    return docs.select(key, "text").mapInArrow(find, schema)


def run_digests(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Number of runs of every document, its longest run, and digests of all runs and of the collapsed text.

    The longest run is the earliest among equals (four nulls without runs); ``exponent_milli`` is a
    thousandth of a period each.
    """

    def line(run: Column) -> Column:
        return F.concat_ws(",", run.start, run.length, run.period)

    found = periodic_runs(docs, key)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("back"), (-r.period).alias("short"))))
    return found.withColumn("longest", longest).select(
        key,
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.back")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.short")).alias("period"),
        F.expr("1000 * longest.length div -longest.short").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
