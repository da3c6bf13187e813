"""JSON-lines readers, dump merge and Parquet round trip, and message decoding."""

from __future__ import annotations

import os

import pytest
from fleetpulse.sources.messages import decode_messages

# Made-up frames: one clean, one with a decimal odometer, one cut off.
LINES = [
    '{"id": 1, "timestamp": "2026-03-02T00:00:00Z", "attributes": {"deviceId": "7"}, '
    '"can": {"vehicle": {"mileage": {"distance": 100}}}, "speedLimit": 90}',
    '{"id": 2, "timestamp": "2026-03-02T00:01:00Z", "attributes": {"deviceId": "7"}, '
    '"can": {"vehicle": {"mileage": {"distance": 12.5}}}}',
    '{"id": 3, "timestamp": "2026-03-0',
]


@pytest.fixture()
def dump(scratch_dir):
    path = os.path.join(scratch_dir, "frames.json")
    with open(path, "w", encoding="utf-8") as out:
        out.write("\n".join(LINES) + "\n")
    return path


def test_decode_messages_keeps_message_position(spark):
    rows = [("telemetry", 0, 5, b"7", LINES[0].encode(), None), ("telemetry", 0, 6, None, b"{", None)]
    messages = spark.createDataFrame(
        rows, "topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY, timestamp TIMESTAMP")
    decoded = decode_messages(messages).orderBy("message.offset").collect()
    assert decoded[0].id == 1 and decoded[0].attributes.deviceId == "7"
    assert decoded[0].message.offset == 5
    assert decoded[1].id is None and decoded[1].message.offset == 6
