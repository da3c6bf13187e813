"""Secrets in texts: known forms, and random strings told by how badly a tokenizer compresses them.

A tokenizer's vocabulary holds common pieces of words, so ordinary text takes few tokens and random
characters take many. A string with few characters a token is a likely key or password, unless it is a
known digest or an identifier.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_STRING = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Digests (MD5, SHA-1, SHA-2) in hexadecimal digits, UUIDs, numbers, and words or names without digits in
# one case or with capitals at word starts.
_KNOWN = re.compile(
    r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
    r"|(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})|[0-9+/_=-]+|[A-Z+/_=-]+|(?:[A-Z]?[a-z]{2,}+|[+/_=-])++"
)
# How the vocabulary's tokenizer cuts text before it merges pieces.
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SLICE = 1000


def _known_forms(text: str) -> list[tuple[int, int, str]]:
    """Spans of assignments, access keys and hexadecimal strings in ``text``."""
    found = [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    return found + [(*m.span(), "hex") for m in _HEX.finditer(text)]


def find_secrets(docs: DataFrame, rank_file: str, key: str = "doc_id", most_per_token: float = 1.9) -> DataFrame:
    """``key, spans`` for every row of ``docs`` (the key column and ``text``).

    ``spans`` lists ``start, end, kind`` in code points, the end exclusive, by start and then in the order
    of ``KINDS``. ``assign`` is a value of six and more characters given to a password, token or key,
    ``access`` an access key id, ``hex`` 24 and more hexadecimal digits. ``random`` is a string of 20 and
    more letters, digits and ``+/_=-`` that touches none of those, is no known digest or identifier, and
    has at most ``most_per_token`` characters a token in the vocabulary of ``rank_file`` (tiktoken's
    format, read once and sent with the tasks). Null and empty texts have no spans. Rows with equal keys
    are told apart by nothing but their order; other columns are not carried.
    """
    with open(rank_file, "rb") as file:
        # a worker process keeps the broadcast value, and so the tokenizer, from task to task
        vocabulary = docs.sparkSession.sparkContext.broadcast({"file": file.read()})

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        kept = vocabulary.value
        if "tokenizer" not in kept:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, kept["file"].splitlines())}
            kept["tokenizer"] = tiktoken.Encoding("ranks", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={})
        tokenizer = kept["tokenizer"]

        def is_random(string: str) -> bool:
            slices = [string[at : at + _SLICE] for at in range(0, len(string), _SLICE)]  # long ones would take long at once
            return len(string) <= most_per_token * sum(map(len, map(tokenizer.encode_ordinary, slices)))

        def spans(text: str) -> list[tuple[int, int, str]]:
            found = _known_forms(text)
            known, at, reach = sorted(found), 0, 0
            for match in _STRING.finditer(text):
                start, end = match.span()
                while at < len(known) and known[at][0] < end:
                    reach, at = max(reach, known[at][1]), at + 1
                if reach <= start and not _KNOWN.fullmatch(match[0]) and is_random(match[0]):
                    found.append((start, end, "random"))
            return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))

        fields = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])
        for batch in batches:
            rows = [[dict(zip(("start", "end", "kind"), s)) for s in spans(text.as_py() or "")] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(fields))], [key, "spans"])

    schema = StructType([docs.schema[key], *StructType.fromDDL("spans array<struct<start:long,end:long,kind:string>>").fields])
    return docs.select(key, "text").mapInArrow(find, schema)
