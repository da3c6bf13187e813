"""Packing tokenised documents into fixed-length training sequences by best-fit decreasing.

Best-fit decreasing takes pieces from longest to shortest and puts each into the open sequence with
the least room that still holds it. Pieces of equal length are interchangeable, so the whole corpus
is packed from its length histogram (at most one row per length): a segment tree over remaining
capacities finds the tightest open sequences, and each step fills a run of equal sequences at once.
The result is a short plan, which every piece looks up by its length and its rank among the pieces
of that length. Only the histogram reaches the driver.
"""

from __future__ import annotations

import os
import string
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.storage import stored

_PIECES = "{key} {type}, piece int, start long, length long, ids_crc32 long, task int, task_rank long"
_ALNUM, _PUNCTUATION = np.zeros((2, 256), bool)
_ALNUM[list(string.ascii_lowercase.encode() + string.digits.encode())] = True
_PUNCTUATION[list(string.punctuation.encode())] = True


class CapacityTree:
    """Segment tree over remaining capacities 0..size: which of them have open sequences."""

    def __init__(self, size: int) -> None:
        self.leaves = 1 << size.bit_length()
        self.open = [False] * (2 * self.leaves)

    def mark(self, capacity: int, is_open: bool) -> None:
        node = self.leaves + capacity
        self.open[node] = is_open
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest open capacity of at least ``length``, in logarithmic time."""
        node = self.leaves + length
        if self.open[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.open[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.open[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return None


def best_fit_plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over ``{length: number of pieces}``.

    Returns steps ``(length, first rank, first sequence, pieces per sequence, offset)``: from its
    first rank on, the pieces of that length fill consecutive sequences, so many in each, the first
    of them at the offset.
    """
    tree = CapacityTree(capacity)
    runs: dict[int, list[tuple[int, int]]] = {}  # remaining capacity -> (first sequence, sequences)
    steps = []
    sequences = 0

    def leave(room: int, first: int, count: int) -> None:
        if room and count:
            runs.setdefault(room, []).append((first, count))
            tree.mark(room, True)

    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first, count = capacity, sequences, -(-left // (capacity // length))
                sequences += count
            else:
                first, count = runs[room].pop()
                tree.mark(room, bool(runs[room]))
            each = room // length
            steps.append((length, rank, first, each, capacity - room))
            full, rest = min(count, left // each), 0
            leave(room - each * length, first, full)
            placed = full * each
            if full < count and left > placed:
                rest = left - placed
                leave(room - rest * length, first + full, 1)
            leave(room, first + full + bool(rest), count - full - bool(rest))
            rank += placed + rest
            left -= placed + rest
    return steps


class WordTokens:
    """Token ids of texts as little-endian bytes, each word encoded once.

    For tokenizers that lower-case, drop white space, split letters and digits from punctuation and mark
    word ends in their tokens, so that a text's ids are its words' ids in a row. Texts are cut at white space
    and between an ASCII letter or digit and the ASCII punctuation behind it, which leaves few different
    words. Those used of late are kept: when ``most_words`` are known, all but the current generation go.
    """

    def __init__(self, tokenizer_json: str, most_words: int = 400_000) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.most_words = most_words
        self.known: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}

    def texts_ids(self, texts: list[str]) -> Iterator[bytes]:
        """The token ids of each text."""
        rows, fresh = [], set()
        for text, words in zip(texts, _words(texts)):
            if "<|" in text:  # may hold one of the vocabulary's special tokens
                rows.append(([self._encoded(text)], [], []))
                continue
            ids = list(map(self.known.get, words))
            holes = [i for i, found in enumerate(ids) if found is None] if None in ids else []
            fresh.update(words[i] for i in holes)
            rows.append((ids, holes, words))
        if len(self.known) + len(fresh) > self.most_words:
            self.known, self.earlier = {}, self.known
        again = fresh & self.earlier.keys()
        learnt = {word: self.earlier[word] for word in again} | self._learnt(fresh - again)
        self.known |= learnt
        for ids, holes, words in rows:
            for i in holes:
                ids[i] = learnt[words[i]]
            yield b"".join(ids)

    def _learnt(self, words: set[bytes]) -> dict[bytes, bytes]:
        texts = {word: word.decode() for word in words}
        plain = [word for word, text in texts.items() if text.isalpha()]
        ids = self._encoded(" ".join([texts[word] for word in plain]))
        ends = 4 * (np.flatnonzero(self.ends_word[np.frombuffer(ids, "<u4")]) + 1)
        if len(ends) != len(plain):  # a letter that the tokenizer doesn't count as one
            return {word: self._encoded(text) for word, text in texts.items()}
        found = {word: ids[a:b] for word, a, b in zip(plain, [0, *ends[:-1].tolist()], ends.tolist())}
        return found | {word: self._encoded(texts[word]) for word in words - found.keys()}

    def _encoded(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def _words(texts: list[str]) -> Iterator[list[bytes]]:
    """The words of each text, ASCII letters lower-cased, punctuation behind a letter or digit apart."""
    parts = [text.encode() for text in texts]
    data = np.frombuffer(b"".join(parts).lower(), np.uint8)
    cut = np.zeros(len(data) + 1, np.int64)
    cut[1:-1] = _ALNUM[data[:-1]] & _PUNCTUATION[data[1:]] if len(data) else 0
    shift = np.cumsum(cut)
    spaced = np.full(len(data) + shift[-1], ord(" "), np.uint8)
    spaced[np.arange(len(data)) + shift[:-1]] = data
    spaced = spaced.tobytes()
    at = 0
    for end in np.cumsum([len(part) for part in parts]).tolist():
        until = end + int(shift[end]) if end < len(data) else len(spaced)
        yield spaced[at:until].split()
        at = until


def pack_documents(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 4096, end_id: int = 1, key: str = "doc_id"
) -> DataFrame:
    """Place every document in sequences of at most ``max_tokens`` tokens.

    A document's tokens are its text's ids and ``end_id``; a longer one is cut into full pieces and
    a rest. Returns per piece: the key column, ``piece``, ``start`` (document ids before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers), ``sequence_id``
    and ``offset``. Null and empty texts are one piece of one token; a key that occurs in several
    rows gets the pieces of each. The tokenizer file is read once and sent with the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        # a worker process keeps the broadcast value, and so the words it knows, from task to task
        vocabulary = docs.sparkSession.sparkContext.broadcast({"file": file.read()})
    end = np.array([end_id], "<u4").tobytes()
    width = 4 * max_tokens

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        kept = vocabulary.value
        if "words" not in kept:
            kept["words"] = WordTokens(kept["file"])
        words, task, seen = kept["words"], TaskContext.get().partitionId(), Counter()
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            rows = []
            texts = words.texts_ids([text or "" for text in batch.column(1).to_pylist()])
            for name, ids in zip(batch.column(0).to_pylist(), texts):
                ids += end
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at : at + width]
                    length = len(part) // 4
                    rows.append((name, piece, at // 4, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, names)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = StructType.fromDDL(_PIECES.format(key=key, type=docs.schema[key].dataType.simpleString()))
    arrow = to_arrow_schema(schema)
    names, types = arrow.names, arrow.types
    pieces = stored(docs.select(key, "text").mapInArrow(cut, schema), "pieces")

    counts = stored(pieces.groupBy("length", "task").agg(F.count("*").alias("pieces")), "piece-counts")
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("pieces").alias("n")).collect()}
    plan = np.array(sorted(best_fit_plan(histogram, max_tokens)), np.int64).reshape(-1, 5)

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "task"]).select(
        key, "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("task_rank")).alias("rank")
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_step = np.searchsorted(plan[:, 0], np.arange(max_tokens + 2))
        for batch in batches:
            length, rank = (batch.column(n).to_numpy() for n in ("length", "rank"))
            step = np.empty(len(rank), np.int64)
            for one in np.unique(length):
                of = length == one
                a, b = first_step[one], first_step[one + 1]
                step[of] = a + np.searchsorted(plan[a:b, 1], rank[of], "right") - 1
            _, begin, sequence, each, offset = plan[step].T
            nth = rank - begin
            columns = [*batch.columns[:5], pa.array(sequence + nth // each), pa.array(offset + nth % each * length)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:5], "sequence_id", "offset"])

    kept = ranked.drop("rank").schema
    return ranked.mapInArrow(place, kept.add("sequence_id", "long").add("offset", "long"))
