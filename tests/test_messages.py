"""Topic messages: UTF-8 repair, quarantine reasons and schema inference, checked against plain Python."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T
from fleetpulse.schemas import FRAME_SCHEMA
from fleetpulse.sources import messages as M

MESSAGE_DDL = "topic STRING, partition INT, offset BIGINT, value BINARY"


def python_reason(raw):
    """Quarantine reason computed with the json module and the declared schema."""
    if raw is None or len(raw) == 0:
        return "empty"
    try:
        text = bytes(raw).decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8"
    try:
        doc = json.loads(text)
    except ValueError:
        return "malformed_json"
    if not isinstance(doc, dict):
        return "malformed_json"

    def bad(value, kind):
        if value is None:
            return False
        if isinstance(kind, T.StructType):
            if not isinstance(value, dict):
                return True
            return any(bad(value.get(f.name), f.dataType) for f in kind.fields)
        if isinstance(kind, (T.LongType, T.IntegerType)):
            return isinstance(value, bool) or not isinstance(value, int)
        if isinstance(kind, T.DoubleType):
            return isinstance(value, bool) or not isinstance(value, (int, float))
        if isinstance(kind, T.BooleanType):
            return not isinstance(value, bool)
        return isinstance(value, (dict, list))

    return "type_mismatch" if bad(doc, FRAME_SCHEMA) else None


def test_repair_replaces_invalid_bytes_with_hex(spark):
    # Made-up values: Latin-1 text, a literal backslash-x, and plain ASCII.
    rows = [("t", 0, 1, bytes([0x6E, 0x69, 0xF1, 0x6F])), ("t", 0, 2, b"a\\xb"), ("t", 0, 3, b"{}"),
            ("t", 0, 4, None), ("t", 0, 5, b"")]
    df = spark.createDataFrame(rows, MESSAGE_DDL)
    out = {r.offset: r.line for r in M.repair_utf8(df).collect()}
    assert out == {1: "nif1o", 2: "ab", 3: "{}", 5: ""}


def test_quarantine_reasons_on_made_up_values(spark):
    rows = [
        ("t", 0, 1, None), ("t", 0, 2, b""), ("t", 0, 3, bytes([0x7B, 0xF1, 0x7D])),
        ("t", 0, 4, b'{"id": 1'), ("t", 0, 5, b"[1, 2]"), ("t", 0, 6, b'{"id": 1.5}'),
        ("t", 0, 7, b'{"can": {"fuel": {"level": "55"}}}'), ("t", 0, 8, b'{"ignition": {"status": 1}}'),
        ("t", 0, 9, b'{"gnss": "x"}'), ("t", 0, 10, b'{"id": 5, "speedLimit": "fast"}'),
        ("t", 0, 11, b'{"gnss": {"coordinate": {"lat": 41}}}'), ("t", 0, 12, b'{"id": 1} x'),
    ]
    df = spark.createDataFrame(rows, MESSAGE_DDL)
    got = {r.offset: r.reason for r in M.message_quarantine(df).collect()}
    expected = {o: python_reason(v) for _, _, o, v in rows if python_reason(v)}
    assert got == expected


def test_quarantine_on_table_matches_python(spark, small_tables):
    messages = spark.read.parquet(os.path.join(small_tables, "telemetry_messages.parquet"))
    got = {(r.topic, r.partition, r.offset): r.reason for r in M.message_quarantine(messages).collect()}
    expected = {}
    for r in messages.select("topic", "partition", "offset", "value").collect():
        reason = python_reason(r.value)
        if reason:
            expected[(r.topic, r.partition, r.offset)] = reason
    assert got == expected and len(got) > 5


def test_repair_on_table_matches_python(spark, small_tables):
    messages = spark.read.parquet(os.path.join(small_tables, "telemetry_messages.parquet"))
    got = {(r.topic, r.partition, r.offset): r.line for r in M.repair_utf8(messages).collect()}
    expected = {
        (r.topic, r.partition, r.offset): bytes(r.value).decode("utf-8", "backslashreplace").replace("\\x", "")
        for r in messages.where(F.col("value").isNotNull()).collect()
    }
    assert got == expected
