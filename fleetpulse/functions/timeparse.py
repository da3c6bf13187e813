"""Parsing of ISO-8601 UTC time text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape: date, 'T', time, an optional fraction of 1 to 9 digits, then 'Z'.
ISO_UTC_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:[0-5]\d(\.\d{1,9})?Z\z"


def parse_iso_utc(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.f]Z`` into a timestamp, reading it as UTC.

    The fraction is a decimal fraction of a second, cut (not rounded) to microseconds, so ``.04``
    is 40 ms and ``.1234567`` is 123,456 µs. Any other shape, an impossible date or time, and null
    give null. Once the shape is checked, a plain cast reads the text; its ``Z`` names the zone, so the
    result does not depend on that of the session.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(ISO_UTC_SHAPE), text.try_cast("timestamp"))
