"""Stable text ids.

Journeys and alerts get ids derived from what they are, so a rerun of a job produces the same ids
and a store can skip rows it already holds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_id(kind: str, *parts: Column | str) -> Column:
    """An md5 of ``kind`` and the parts, laid out like a UUID (8-4-4-4-12 hex digits).

    Null parts are written as the empty marker ``\\N`` so that a null and an empty string differ.
    Timestamps should be passed as epoch microseconds to keep the id independent of the session
    time zone.
    """
    cols = [F.coalesce((F.col(p) if isinstance(p, str) else p).cast("string"), F.lit("\\N"))
            for p in parts]
    digest = F.md5(F.concat_ws("|", F.lit(kind), *cols))
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.substring(digest, 13, 4),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )
