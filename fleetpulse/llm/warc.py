"""Writing pages to WARC archives and reading archives back, damaged ones included.

Each record is a gzip member of its own. The reader checks every record; where one fails, it looks
for the next place at which a record begins and checks out, goes on from there, and reports the bytes
between as a gap. Archives are read in pieces, so memory holds one record at a time.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetpulse.llm.storage import stored, work_folder

_MEMBER, _VERSION = b"\x1f\x8b\x08", b"WARC/1."
_WINDOW = 1 << 20
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_TEXTS = ("record_id", "record_type", "target_uri", "refers_to", "payload_digest")
RECORDS = pa.schema(
    [
        ("archive", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("gap", pa.string()),
        *((name, pa.string()) for name in _TEXTS),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
    ]
)


def base32_sha1(payload: bytes) -> str:
    """The digest that WARC headers carry: upper-case base32 of the SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(record_id: str, uri: str | None, date: str, payload: bytes, refers_to: str | None = None) -> bytes:
    """One gzip member with a response record, or a revisit of the record it refers to."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri) if uri else None,
        "WARC-Profile": _REVISIT if refers_to else None,
        "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
        "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return gzip.compress(head.encode("utf-8", "replace") + block + b"\r\n\r\n", 6, mtime=0)


class Damage(ValueError):
    """A record that fails a check."""


def _headers(text: bytes) -> dict[str, str]:
    lines = text.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if ":" in line)}


def parse_record(data: bytes) -> dict:
    """The fields of a whole record; raises :class:`Damage` when it isn't one."""
    head, mark, rest = data.partition(b"\r\n\r\n")
    if not data.startswith(_VERSION) or not mark:
        raise Damage("no version line")
    fields = _headers(head)
    if not fields.get("content-length", "").isdigit():
        raise Damage("no length")
    size = int(fields["content-length"])
    if rest[size:] != b"\r\n\r\n":
        raise Damage("wrong length")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    if not http.startswith(b"HTTP/"):
        http, payload = b"", rest[:size]
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if kind == "revisit":
        told = _headers(http).get("content-length", "")
        length = int(told) if told.isdigit() else None
    else:
        length = len(payload)
        if digest and digest != base32_sha1(payload):
            raise Damage("wrong digest")
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>") or None,
        "record_type": kind,
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "payload_digest": digest,
        "payload_bytes": length,
        "payload": None if kind == "revisit" else payload,
    }


def _record_at(file: pa.NativeFile, at: int, size: int) -> tuple[bytes, int]:
    """The bytes of the record that begins at ``at``, and where it ends in the file."""
    begin = file.read_at(min(_WINDOW, size - at), at)
    if begin.startswith(_MEMBER):
        unpack, parts, position, piece = zlib.decompressobj(31), [], at, begin
        while piece:
            try:
                parts.append(unpack.decompress(piece))
            except zlib.error as error:
                raise Damage("damaged member") from error
            position += len(piece)
            if unpack.eof:
                return b"".join(parts), position - len(unpack.unused_data)
            piece = file.read_at(min(_WINDOW, size - position), position) if position < size else b""
        raise Damage("cut off")
    if begin.startswith(_VERSION):
        head, mark, _ = begin.partition(b"\r\n\r\n")
        length = _headers(head).get("content-length", "")
        if not mark or not length.isdigit():
            raise Damage("no length")
        end = at + len(head) + 8 + int(length)
        if end > size:
            raise Damage("cut off")
        return file.read_at(end - at, at), end
    raise Damage("no record")


def _next_start(file: pa.NativeFile, at: int, size: int) -> int:
    """The next place from ``at`` on where a member or a version line may begin, or the end."""
    while at < size:
        piece = file.read_at(min(_WINDOW, size - at), at)
        found = [i for i in (piece.find(_MEMBER), piece.find(_VERSION)) if i >= 0]
        if found:
            return at + min(found)
        if at + len(piece) >= size:
            break
        at += len(piece) - len(_VERSION) + 1
    return size


def salvage(file: pa.NativeFile) -> Iterator[dict]:
    """Every record that checks out, and a row with ``gap`` (the first fault) for bytes passed over."""
    size, at, lost, why = file.size(), 0, None, ""
    while at < size:
        try:
            data, end = _record_at(file, at, size)
            record = parse_record(data)
        except Damage as damage:
            if lost is None:
                lost, why = at, str(damage)
            at = _next_start(file, at + 1, size)
            continue
        if lost is not None:
            yield {"offset": lost, "length": at - lost, "gap": why}
            lost = None
        yield record | {"offset": at, "length": end - at}
        at = end
    if lost is not None:
        yield {"offset": lost, "length": size - lost, "gap": why}


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that Spark names, and the folder's path in it."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", folder))  # Hadoop's connectors to S3 have names of their own


def write_archives(pages: DataFrame, folder: str, date: str, archive_bytes: int = 64 << 20) -> DataFrame:
    """Write ``record_id, uri, text, refers_to`` rows as archives in ``folder``; returns their paths.

    The text is stored in UTF-8 (null: empty). Rows with ``refers_to`` become revisits. Each attempt at a
    task writes files of its own, and only those of finished tasks are in the result.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _file_system(folder)
        name, paths, out = f"{root}/pages-{TaskContext.get().taskAttemptId()}", [], None
        for batch in batches:
            columns = (batch.column(c) for c in ("record_id", "uri", "text", "refers_to"))
            for record_id, uri, text, refers_to in zip(*columns):
                if out is None:
                    paths.append(f"{name}-{len(paths)}.warc.gz")
                    out = store.open_output_stream(paths[-1], compression=None)
                payload = (text.as_py() or "").encode("utf-8", "replace")
                out.write(record_bytes(record_id.as_py(), uri.as_py(), date, payload, refers_to.as_py()))
                if out.tell() >= archive_bytes:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], ["archive"])

    return stored(pages.select("record_id", "uri", "text", "refers_to").mapInArrow(write, "archive string"), "archives")


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """All records and gaps of the archives named in column ``archive`` (paths in ``folder``'s store)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = _file_system(folder)
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            rows, held = [], 0
            with store.open_input_file(path) as file:
                for found in salvage(file):
                    payload = found.pop("payload", None)
                    payload = payload if payloads else None
                    rows.append(dict.fromkeys(RECORDS.names) | found | {"archive": path, "payload": payload})
                    held += len(payload or b"")
                    if len(rows) >= 5000 or held >= 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, RECORDS)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, RECORDS)

    return archives.repartition(max(archives.count(), 1)).mapInArrow(read, from_arrow_schema(RECORDS))


def whole_records(records: DataFrame) -> DataFrame:
    """Records of archives that must be whole: the first gap in them ends the query, naming its place."""
    place = F.concat_ws(" ", F.lit("damaged archive"), "archive", F.lit("at byte"), "offset", F.lit("for"), "length", F.lit("bytes:"), "gap")
    return records.filter(F.assert_true(F.col("gap").isNull(), place).isNull())


def archived_pages(pages: DataFrame, date: str = "2026-03-02T00:00:00Z") -> DataFrame:
    """Archive ``page_id, url, html`` and return what the archives say of each page.

    Of pages with an equal payload, the one with the largest ``page_id`` is a response and the others
    revisit it. Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``. Should an archive
    be damaged before it is read back, the query fails instead of leaving pages out.
    """
    name = "urn:page:"
    payload = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("same"))
    latest = (
        pages.select("page_id", F.sha2(payload, 256).alias("same"))
        .groupBy("same")
        .agg(F.max("page_id").alias("latest"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    older = F.when(F.col("page_id") != F.col("latest"), F.concat(F.lit(name), "latest"))
    rows = keyed.join(latest, "same", "left").select(
        F.concat(F.lit(name), "page_id").alias("record_id"), F.col("url").alias("uri"), F.col("html").alias("text"), older.alias("refers_to")
    )
    folder = work_folder(pages.sparkSession, "archives")
    records = whole_records(read_archives(write_archives(rows, folder, date), folder, payloads=False))

    def number(column: str) -> Column:
        return F.substring_index(column, ":", -1).cast("long").alias("page_id" if column == "record_id" else column)

    return records.select(number("record_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to"))
