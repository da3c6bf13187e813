"""Periodic runs against trying every period at every word. All texts are made up."""

from __future__ import annotations

import hashlib
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from fleetpulse.llm.periodic_runs import find_runs, periodic_runs, run_digests


def runs_by_trial(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(6, 4 * period):
                    found.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted(((a, n, p) for (a, n), p in found.items()), key=lambda run: (run[0], run[2]))


def text_of_repeats(seed: int) -> list[bytes]:
    draw, words = random.Random(seed), []
    letters = draw.choice([1, 2, 3, 60])
    for _ in range(draw.randrange(5)):
        unit = [b"w%d" % draw.randrange(letters) for _ in range(draw.choice([1, 2, 5, 7, 8, 9, 15, 16, 17, 33, 40]))]
        words += (unit * 9)[: int(len(unit) * draw.uniform(1, 9))]
        words += [b"w%d" % draw.randrange(letters) for _ in range(draw.randrange(4))]
    return words


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(0, 10**9), min_size=1, max_size=5))
def test_runs_equal_trial_of_every_period(seeds):
    texts = [text_of_repeats(seed) for seed in seeds]
    runs, bounds = find_runs(texts)
    for i, words in enumerate(texts):
        assert [tuple(run) for run in runs[bounds[i] : bounds[i + 1]].tolist()] == runs_by_trial(words)


def test_one_long_run_of_one_word_and_of_many():
    unit = [b"u%d" % i for i in range(700)]
    runs, bounds = find_runs([[b"a"] * 50_000, [], unit * 60])
    assert runs.tolist() == [[0, 50_000, 1], [0, 42_000, 700]] and bounds.tolist() == [0, 1, 1, 2]


def test_collapsed_texts_and_digests(spark):
    texts = [None, "", " \n", "a b", "go " * 6, "x\ta b\na b a b a  b z", "A a A a A a A a", "é  é  é  é  é  é "]
    rows = [*enumerate(texts), (4, "go " * 6), (-1, "b " * 9)]
    docs = spark.createDataFrame([(*row, "made up") for row in rows], "doc_id long, text string, runs string")
    found = sorted((r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in periodic_runs(docs).collect())
    assert found == [
        (-1, [(0, 9, 1)], "b"),
        (0, [], ""),
        (1, [], ""),
        (2, [], ""),
        (3, [], "a b"),
        (4, [(0, 6, 1)], "go"),
        (4, [(0, 6, 1)], "go"),
        (5, [(1, 8, 2)], "x a b z"),
        (6, [(0, 8, 2)], "A a"),
        (7, [(0, 6, 1)], "é "),
    ]
    digests = {r.doc_id: tuple(r)[1:] for r in run_digests(docs.filter("doc_id in (1, 5)")).collect()}
    none, some, text = (hashlib.sha256(s).hexdigest() for s in (b"", b"1,8,2\n", b"x a b z"))
    assert digests == {1: (0, None, None, None, None, none, none), 5: (1, 1, 8, 2, 4000, some, text)}
    assert periodic_runs(docs.limit(0)).count() == 0
