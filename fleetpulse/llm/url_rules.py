"""Allow and block rules for URLs, looked up in a sorted digest array.

A rule is a host and the beginning of a path. It fits the host itself and all its subdomains when
the URL's path begins with the rule's path; among fitting rules the longest wins (host and path
together, then the longer host), and a URL that no rule fits gets the default verdict.

The index is a set of flat files: sorted 64-bit xxhash keys with the rule strings beside them. Spark
ships the files to each executor once, where tasks memory-map them, find a whole batch of candidate
keys by binary search, and compare the stored strings, so that a hash collision never decides.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERDICTS = ("allow", "block")
_PARTS = ("keys", "owners", "starts", "text", "verdicts", "hosts", "host_starts", "host_text", "lengths")
_shipped: list[tempfile.TemporaryDirectory] = []  # executors fetch the files late; removed at exit


def split_url(url: str | None) -> tuple[bytes, bytes]:
    """Host (after the first ``://``, A-Z lower-cased) and path (up to ``?`` or ``#``) as UTF-8.

    Null URLs and URLs without ``://`` have neither.
    """
    rest = (url or "").encode("utf-8", "replace").partition(b"://")[2]
    for mark in (b"?", b"#"):
        rest = rest.partition(mark)[0]
    host, slash, path = rest.partition(b"/")
    return host.lower(), slash + path


def _packed(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted keys of ``strings``, and the strings in that order as starts and bytes."""
    keys = np.array([xxhash.xxh64_intdigest(s) for s in strings], np.uint64)
    order = np.argsort(keys, kind="stable")
    ordered = [strings[i] for i in order]
    starts = np.concatenate(([0], np.cumsum([len(s) for s in ordered], dtype=np.int64)))
    return keys[order], starts.astype(np.int64), np.frombuffer(b"".join(ordered) or b"\0", np.uint8)


def write_index(rules: list[tuple[str, str, str]], folder: str) -> None:
    """Write the digest arrays of ``(host, path, verdict)`` rules to ``folder``."""
    best = {(h.encode().lower(), p.encode()): VERDICTS.index(v) for h, p, v in sorted(rules, key=lambda r: r[2])}
    names = [h + b"\n" + p for h, p in best]
    keys, starts, text = _packed(names)
    verdict_of = dict(zip(names, best.values()))
    ordered = [text[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])] if names else []
    hosts, host_starts, host_text = _packed(sorted({h for h, _ in best}))
    arrays = {
        "keys": keys,
        "owners": np.array([len(n.partition(b"\n")[0]) for n in ordered], np.int32),
        "starts": starts,
        "text": text,
        "verdicts": np.array([verdict_of[n] for n in ordered], np.int8),
        "hosts": hosts,
        "host_starts": host_starts,
        "host_text": host_text,
        "lengths": np.unique([len(p) for _, p in best]).astype(np.int64),
    }
    for name in _PARTS:
        np.save(os.path.join(folder, f"{name}.npy"), arrays[name])


def _found(keys: np.ndarray, starts: np.ndarray, text: np.ndarray, wanted: list[bytes]) -> np.ndarray:
    """Index of each wanted string among the stored ones, or -1."""
    if not wanted or not len(keys):
        return np.full(len(wanted), -1)
    probes = np.array([xxhash.xxh64_intdigest(w) for w in wanted], np.uint64)
    at = np.searchsorted(keys, probes)
    result = np.full(len(wanted), -1)
    for i in np.flatnonzero(keys[np.minimum(at, len(keys) - 1)] == probes):
        k = at[i]
        while k < len(keys) and keys[k] == probes[i]:  # several strings may share a key
            if text[starts[k] : starts[k + 1]].tobytes() == wanted[i]:
                result[i] = k
                break
            k += 1
    return result


class RuleIndex:
    """Memory-mapped digest arrays written by :func:`write_index`."""

    def __init__(self, paths: dict[str, str]) -> None:
        self.array = {name: np.load(path, mmap_mode="r") for name, path in paths.items()}

    def longest(self, urls: list[tuple[bytes, bytes]]) -> list[tuple[bytes, bytes, str] | None]:
        """The winning rule of each (host, path), or None."""
        a = self.array
        suffixes: dict[bytes, list[bytes]] = {}
        for host, _ in urls:
            if host not in suffixes:
                labels = host.split(b".")
                suffixes[host] = [b".".join(labels[i:]) for i in range(len(labels))]
        every = sorted({s for found in suffixes.values() for s in found})
        known = {s for s, k in zip(every, _found(a["hosts"], a["host_starts"], a["host_text"], every)) if k >= 0}
        owners, wanted = [], []
        for i, (host, path) in enumerate(urls):
            for suffix in suffixes[host]:
                if suffix in known:
                    for n in a["lengths"]:
                        if n <= len(path):
                            owners.append(i)
                            wanted.append(suffix + b"\n" + path[:n])
        winner: list[tuple[bytes, bytes, str] | None] = [None] * len(urls)
        for i, name, k in zip(owners, wanted, _found(a["keys"], a["starts"], a["text"], wanted)):
            if k >= 0:
                host, _, path = name.partition(b"\n")
                now = winner[i]
                if now is None or (len(host + path), len(host)) > (len(now[0] + now[1]), len(now[0])):
                    winner[i] = (host, path, VERDICTS[a["verdicts"][k]])
        return winner


def _ship(spark: SparkSession, rules: list[tuple[str, str, str]]) -> dict[str, str]:
    """Write an index and have Spark copy its files to the executors; returns their shipped names."""
    folder = tempfile.TemporaryDirectory(prefix=f"url-rules-{uuid.uuid4().hex}-")
    _shipped.append(folder)
    path = os.path.realpath(folder.name)
    write_index(rules, path)
    names = {}
    for part in _PARTS:
        names[part] = f"{os.path.basename(path)}-{part}.npy"
        os.rename(os.path.join(path, f"{part}.npy"), os.path.join(path, names[part]))
        spark.sparkContext.addFile(os.path.join(path, names[part]))
    return names


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    url_column: str = "url",
    rules_per_index: int = 2_000_000,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block); a rule given twice with
    different verdicts blocks. One index holds about ``rules_per_index`` rules at most; longer lists
    are split by hash into several indexes that are probed in turn, keeping the longest rule found.
    Columns of ``pages`` with the names of added columns are replaced. Null URLs get empty host
    and path, no rule and the default verdict.
    """
    spark = pages.sparkSession
    shares = 1 + rules.count() // rules_per_index
    added = ("host", "path", "rule", "verdict")
    judged = pages.drop(*added).select(
        "*", *(F.lit(None).cast("string").alias(c) for c in added), F.lit(0).alias("_rule_host_length")
    )
    schema = judged.schema
    for share in range(shares):
        chosen = rules.filter(F.pmod(F.xxhash64("host", "path"), F.lit(shares)) == share)
        names = _ship(spark, [(r.host, r.path, r.verdict) for r in chosen.toLocalIterator()])

        def probe(batches: Iterator[pa.RecordBatch], names: dict[str, str] = names) -> Iterator[pa.RecordBatch]:
            index = RuleIndex({part: SparkFiles.get(name) for part, name in names.items()})
            for batch in batches:
                table = {name: batch.column(name) for name in batch.schema.names}
                urls = [split_url(u) for u in table[url_column].to_pylist()]
                before = zip(*(table[c].to_pylist() for c in ("rule", "verdict", "_rule_host_length")))
                rule, verdict, size = [], [], []
                for new, old in zip(index.longest(urls), before):
                    if new and (len(new[0] + new[1]), len(new[0])) > (len((old[0] or "").encode()), old[2]):
                        old = ((new[0] + new[1]).decode("utf-8", "replace"), new[2], len(new[0]))
                    rule.append(old[0])
                    verdict.append(old[1] or default)
                    size.append(old[2])
                table |= {
                    "host": pa.array([h.decode("utf-8", "replace") for h, _ in urls], pa.string()),
                    "path": pa.array([p.decode("utf-8", "replace") for _, p in urls], pa.string()),
                    "rule": pa.array(rule, pa.string()),
                    "verdict": pa.array(verdict, pa.string()),
                    "_rule_host_length": pa.array(size, pa.int32()),
                }
                yield pa.RecordBatch.from_pydict(table)

        judged = judged.mapInArrow(probe, schema)
    return judged.drop("_rule_host_length")
