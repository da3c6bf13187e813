"""Raw messages from the telemetry topic: decoding, UTF-8 repair and quarantine.

A message record has ``topic``, ``partition``, ``offset``, ``key``, ``value`` (JSON bytes) and the
broker ``timestamp``. Values may be empty, cut off, Latin-1 encoded or carry values of the wrong
type; these functions decide what to do with each record without failing the stream.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.operators.frames import finite_values, leaf_paths
from fleetpulse.schemas import FRAME_SCHEMA


def value_text(value: Column | str = "value") -> Column:
    """The message value as text (bytes taken as UTF-8, invalid sequences kept as they are)."""
    value = F.col(value) if isinstance(value, str) else value
    return value.cast("string")


_FAULT = "_corrupt_record"
_END = "end of message"
_JSON_RULES = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _FAULT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_SPACE = " \t\r\n"


def _infinite(value: Column, kind: T.DataType) -> Column:
    """Whether a double in ``value`` is infinite."""
    if isinstance(kind, T.DoubleType):
        return F.coalesce(F.abs(value) == float("inf"), F.lit(False))
    found = F.lit(False)
    if isinstance(kind, T.StructType) and "double" in kind.simpleString():
        for field in kind.fields:
            if "double" in field.dataType.simpleString():
                found = found | _infinite(value[field.name], field.dataType)
    return found


def with_parsed_frame(
    text: Column, use: Callable[[Column, Column, Column], Column], declared: T.StructType = FRAME_SCHEMA
) -> Column:
    """``use(frame, complete, fits)`` of a JSON text, which is parsed once.

    ``frame`` is what is readable of the text, with the ``declared`` schema: a value that its field's type
    cannot hold is null, undeclared fields are dropped, and of repeated names the last counts. ``complete``
    tells whether the text is exactly one complete JSON object, white space around it allowed; if not, the
    frame is null. ``fits`` tells whether all declared fields in it hold values of their types.

    The parser stops after the first value and would not see what follows it. So a last field is put into
    the object before its closing brace, and only if that field is read was the brace the object's own.
    """
    schema = T.StructType([*declared.fields, T.StructField(_FAULT, T.StringType()), T.StructField(_END, T.BooleanType())])
    trimmed = F.rtrim(text, F.lit(_SPACE))
    ending = f'"{_END}":true}}'
    marked = F.when(text.rlike(f"^[{_SPACE}]*\\{{[{_SPACE}]*\\}}[{_SPACE}]*\\z"), F.lit("{" + ending)).when(
        trimmed.endswith("}"), F.concat(F.substring(trimmed, F.lit(1), F.length(trimmed) - 1), F.lit("," + ending))
    )

    def read(parsed: Column) -> Column:
        complete = F.coalesce(parsed[_END], F.lit(False))
        frame = F.when(complete, F.struct(*[finite_values(parsed[f.name], f.dataType).alias(f.name) for f in declared.fields]))
        return use(frame, complete, complete & parsed[_FAULT].isNull() & ~_infinite(parsed, declared))

    return F.transform(F.array(F.from_json(marked, schema, _JSON_RULES)), read)[0]


def readable_frames(messages: DataFrame, value: str = "value", declared: T.StructType = FRAME_SCHEMA) -> DataFrame:
    """Add ``frame``: what is readable of each message (see :func:`with_parsed_frame`).

    Invalid UTF-8 bytes read as U+FFFD. Every record keeps its row.
    """
    text = F.make_valid_utf8(value_text(value))
    return messages.withColumn("frame", with_parsed_frame(text, lambda frame, complete, fits: frame, declared))


def decode_messages(messages: DataFrame, value: str = "value") -> DataFrame:
    """Expand JSON message values into telemetry frame columns, as :func:`readable_frames` reads them.

    The other message columns (topic, partition, offset, key, broker timestamp) move into one struct
    column ``message``, since a frame has a ``timestamp`` of its own.
    """
    keep = [c for c in messages.columns if c != value]
    return readable_frames(messages, value).select("frame.*", F.struct(*keep).alias("message"))


def frames_with_bad_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Frames read from JSON lines without ever failing, each with its line in ``_corrupt_record`` if bad.

    A line is bad if it is not one complete JSON object or if a declared field holds a value that its
    type cannot hold; what is readable of it is kept. Null and blank lines have no row.
    """
    text = F.make_valid_utf8(value_text(value))

    def read(frame: Column, complete: Column, fits: Column) -> Column:
        return F.struct(frame.alias("frame"), fits.alias("fits"))

    filled = lines.where(value_text(value).rlike(r"[^\s\x0B]"))
    found = filled.select(text.alias("_line"), with_parsed_frame(text, read).alias("_read"))
    return found.select("_read.frame.*", F.when(~F.col("_read.fits"), F.col("_line")).alias("_corrupt_record"))


def _repair_invalid_udf():
    """Arrow-batched repair of invalid UTF-8 values; defined inside so tasks need no package."""

    def repair(raw):
        if raw is None:
            return None
        return bytes(raw).decode("utf-8", "backslashreplace").replace("\\x", "")

    @F.pandas_udf(T.StringType())
    def repair_invalid(values: pd.Series) -> pd.Series:
        return values.map(repair)

    return repair_invalid


def repair_utf8(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add ``line``: the value as valid UTF-8 text, each invalid byte replaced by its two hex digits.

    Every backslash directly followed by ``x`` is then deleted, also in valid text, so the Latin-1
    bytes ``6E 69 F1 6F`` become ``nif1o``. Valid values are handled by JVM expressions; only the
    invalid ones go through an Arrow-batched Python function. Records with a null value are dropped.
    """
    present = messages.where(F.col(value).isNotNull())
    text = value_text(value)
    valid = present.where(F.is_valid_utf8(text)).withColumn(
        "line", F.replace(text, F.lit("\\x"), F.lit(""))
    )
    invalid = present.where(~F.is_valid_utf8(text)).withColumn(
        "line", _repair_invalid_udf()(F.col(value))
    )
    return valid.unionByName(invalid)


def message_problem(value: Column | str = "value") -> Column:
    """Why a message cannot be decoded cleanly, or null for a clean one.

    The first that applies: ``empty`` (null or zero length), ``invalid_utf8``, ``malformed_json``
    (not exactly one JSON object), ``type_mismatch`` (a declared field holds a JSON value its type
    cannot hold without loss). Undeclared fields never count.
    """
    value = F.col(value) if isinstance(value, str) else value
    text = value_text(value)

    def problem(frame: Column, complete: Column, fits: Column) -> Column:
        return F.when(~complete, F.lit("malformed_json")).when(~fits, F.lit("type_mismatch"))

    return (
        F.when(value.isNull() | (F.length(value) == 0), F.lit("empty"))
        .when(~F.is_valid_utf8(text), F.lit("invalid_utf8"))
        .otherwise(with_parsed_frame(text, problem))
    )


def with_message_problem(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add ``reason`` (see :func:`message_problem`)."""
    return messages.withColumn("reason", message_problem(value))


def split_messages(messages: DataFrame, value: str = "value") -> tuple[DataFrame, DataFrame]:
    """Clean records (to decode) and quarantined ones (``topic, partition, offset, reason``)."""
    checked = with_message_problem(messages, value)
    clean = checked.where(F.col("reason").isNull()).drop("reason")
    quarantined = checked.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "reason"
    )
    return clean, quarantined


def message_quarantine(messages: DataFrame, value: str = "value") -> DataFrame:
    """Records that cannot be decoded cleanly, with the reason."""
    return split_messages(messages, value)[1]


def observed_fields(lines: DataFrame, value: str = "value") -> DataFrame:
    """``path, type, declared`` of every leaf field in JSON lines, names told apart by case.

    ``type`` is ``BIGINT`` for whole numbers, ``DOUBLE`` for numbers with any fraction, ``BOOLEAN``, or
    ``STRING`` for text, lists, mixed values and fields that are only null. Lines that are not one complete
    JSON object make one row ``_corrupt_record``; blank ones count nowhere. Each task reports a field once.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {int: "BIGINT", float: "DOUBLE", bool: "BOOLEAN", type(None): "null"}
        found = set()

        def no_number(name: str) -> None:
            raise ValueError(name)

        def visit(path: str, content: object) -> None:
            if isinstance(content, dict):
                for name, inner in content.items():
                    visit(f"{path}.{name}" if path else name, inner)
            else:
                found.add((path, kinds.get(type(content), "STRING")))

        for batch in batches:
            for line in batch.column(0).to_pylist():
                if line and line.strip():
                    try:
                        content = json.loads(line, parse_constant=no_number)
                    except (ValueError, RecursionError):
                        content = None
                    if isinstance(content, dict):
                        visit("", content)
                    else:
                        found.add(("_corrupt_record", "STRING"))
        yield pa.RecordBatch.from_pylist([{"path": p, "kind": k} for p, k in found], pa.schema([("path", "string"), ("kind", "string")]))

    text = F.make_valid_utf8(value_text(value))
    seen = lines.select(text).mapInArrow(find, "path string, kind string")
    kinds = seen.where("kind != 'null'").groupBy("path").agg(F.sort_array(F.collect_set("kind")).alias("kinds"))
    one = F.when(F.size("kinds") == 1, F.col("kinds")[0]).when(F.array_join("kinds", " ") == "BIGINT DOUBLE", F.lit("DOUBLE"))
    return seen.select("path").distinct().join(kinds, "path", "left").select(
        "path",
        F.coalesce(one, F.lit("STRING")).alias("type"),
        F.col("path").isin(leaf_paths(FRAME_SCHEMA)).alias("declared"),
    )
