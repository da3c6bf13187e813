"""Secret spans. All keys, passwords and digests here are made up for the tests."""

from __future__ import annotations

import os
import re

from fleetpulse.llm.secret_spans import find_secrets

RANDOM = "qZ7xK2vB9wTfL4nR8sYpJ3dGhC6m"


def found_in(spark, texts: list) -> list[list[tuple]]:
    docs = spark.createDataFrame([(i, t, "made up") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = find_secrets(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).collect()
    return [[(s.kind, s.start, s.end) for s in row.spans] for row in sorted(rows)]


def test_known_forms(spark):
    texts = [
        'my PassWord = "hunter22" é',
        "Passwd:abcde token: \"secret\":abcdefgh",  # too short a value; what it consumed is not searched again
        "😀 AKIA" + "Z9" * 8 + " AKIAZ9",
        "a" * 23 + " " + "0f" * 12 + "g",
        "api_key='" + "ab12" * 8 + "'",
        "\u017fecret=abcdefgh to\u212aen=abcdefgh",  # look-alikes of s and k are other letters
    ]
    assert found_in(spark, texts) == [
        [("assign", 3, 23)],
        [("assign", 13, 27)],
        [("access", 2, 22)],
        [("hex", 24, 48)],
        [("assign", 0, 41), ("hex", 9, 41)],
        [],
    ]


def test_random_strings_but_no_digests_identifiers_or_words(spark):
    ordinary = [
        "9E107D9D372BB6826BD81D3542A419D6",
        "123E4567-E89B-12D3-A456-426614174000",
        "4111-1111-1111-1111-1111",
        "internationalization_and_localization_2",
        "HttpServletRequestWrapperFactory",
        "o" * 5000,
    ]
    texts = [f"see {RANDOM}.", f"token={RANDOM}", *ordinary, RANDOM * 400]
    found = found_in(spark, texts)
    assert found[0] == [("random", 4, 4 + len(RANDOM))]
    assert found[1] == [("assign", 0, 6 + len(RANDOM))]
    assert found[2:-1] == [[]] * len(ordinary)
    assert found[-1] == [("random", 0, 400 * len(RANDOM))]


def test_odd_rows(spark):
    assert found_in(spark, [None, "", "\n"]) == [[], [], []]
    assert found_in(spark, []) == []
    many = "token=abcdef " * 3000 + RANDOM
    spans = found_in(spark, [many, many])
    assert spans[0] == spans[1] and [s[1] for s in spans[0]] == [m.start() for m in re.finditer("token|qZ7", many)]
