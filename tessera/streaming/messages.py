"""Parsing of message-log records into typed rows.

A log record is one message file: its path ``<topic>/partition_<n>/<offset>.json``
and its body, a JSON object with ``key``, ``value`` (the event),
``partition``, ``offset``, ``timestamp`` and ``headers``.  The same column
expressions serve the batch scans and the streaming queries, so a stream
lands exactly what a batch read of the log returns.

Bodies are parsed once into a VARIANT; fields are read from it with their
JSON type checked, which tells an absent field from a JSON null and from a
value of the wrong type.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import parse_iso_instant, ts_lit

# Defaults of a message whose body lacks the field.
DEFAULT_PARTITION = 0
DEFAULT_OFFSET = -1

# Columns of a parsed message as the log scan returns them.
MESSAGE_COLUMNS = [
    "path", "topic", "key", "partition", "offset", "timestamp", "headers",
    "event_id", "event_type", "event_ts", "payload", "source", "correlation_id",
]

INTEGER_KINDS = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def vget(v: Column, path: str, type_: str = "variant") -> Column:
    return F.try_variant_get(v, path, type_)


def kind(v: Column) -> Column:
    """JSON kind of a variant value: OBJECT..., ARRAY..., STRING, BIGINT, DECIMAL(..), DOUBLE, BOOLEAN, VOID."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    """True for a JSON object; its own fields are listed, but not what they hold, as the kind would need."""
    return vget(v, "$", "map<string,variant>").isNotNull()


def present(v: Column, field: str) -> Column:
    """True when the object has ``field`` (a JSON null counts as present)."""
    return vget(v, f"$.{field}").isNotNull()


def not_null(v: Column, field: str) -> Column:
    """True when the field is present and not JSON null."""
    x = vget(v, f"$.{field}")
    return x.isNotNull() & ~F.coalesce(F.is_variant_null(x), F.lit(False))


def text(v: Column, field: str) -> Column:
    """The field as text (numbers and booleans rendered); NULL when absent or JSON null."""
    return vget(v, f"$.{field}", "string")


def typed(v: Column, field: str, type_: str) -> Column:
    """The field when its JSON type fits ``type_``, else NULL.

    Strings must be JSON strings; integer types need JSON integers; doubles
    take any JSON number; booleans need JSON booleans; string arrays need a
    JSON array of strings.
    """
    x = vget(v, f"$.{field}")
    k = kind(x)
    if type_ == "string":
        ok = k == "STRING"
    elif type_ in ("bigint", "int"):
        ok = k.isin(INTEGER_KINDS)
    elif type_ == "double":
        ok = k.isin(INTEGER_KINDS + ["DOUBLE", "FLOAT"]) | k.startswith("DECIMAL")
    elif type_ == "boolean":
        ok = k == "BOOLEAN"
    elif type_ == "array<string>":
        ok = k.isin(["ARRAY<STRING>", "ARRAY<VOID>"])
    else:
        raise ValueError(f"unsupported field type {type_}")
    return F.when(ok, vget(x, "$", type_))


def parse_messages(records: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Parse log records (``path``, ``body``) into message rows; unreadable bodies are dropped.

    Defaults: partition 0, offset -1, headers empty, timestamp ``as_of``
    (the processing time when ``as_of`` is None) when absent.  Event fields
    are NULL when the value is absent, null or not an object.  Internal
    columns (prefixed ``_m_``) keep what validation and enrichment need.
    """
    # a filter on parsed fields is not moved below an explode, so each body is parsed once however many fields it looks at
    parsed = records.select("*", F.explode(F.array(F.try_parse_json("body"))).alias("_m_body")).where(is_object(F.col("_m_body")))
    b = F.col("_m_body")
    value = F.when(is_object(vget(b, "$.value")), vget(b, "$.value"))
    ts_text = text(b, "timestamp")
    now = ts_lit(as_of) if as_of is not None else F.current_timestamp()
    parsed = parsed.withColumns({
        "topic": F.substring_index("path", "/", 1),
        "key": text(b, "key"),
        "partition": F.coalesce(vget(b, "$.partition", "int"), F.lit(DEFAULT_PARTITION)),
        "offset": F.coalesce(vget(b, "$.offset", "bigint"), F.lit(DEFAULT_OFFSET).cast("bigint")),
        "timestamp": F.when(ts_text.isNull(), now).otherwise(parse_iso_instant(ts_text)),
        "headers": F.coalesce(vget(b, "$.headers", "map<string,string>"),
                              F.create_map().cast("map<string,string>")),
        "_m_value": value,
    })
    v = F.col("_m_value")
    payload = vget(v, "$.payload")
    payload_text = F.when(payload.isNotNull() & ~F.coalesce(F.is_variant_null(payload), F.lit(False)),
                          F.to_json(payload))
    return parsed.withColumns({
        "event_id": text(v, "event_id"),
        "event_type": text(v, "event_type"),
        "event_ts": text(v, "event_ts"),
        "payload": payload_text,
        "source": text(v, "source"),
        "correlation_id": text(v, "correlation_id"),
        "_m_payload": payload,
        "_m_has_event_type": F.coalesce(present(v, "event_type"), F.lit(False)),
        "_m_has_source": F.coalesce(present(v, "source"), F.lit(False)),
        "_m_source_is_text": F.coalesce(kind(vget(v, "$.source")) == "STRING", F.lit(False)),
        "_m_has_event_id": F.coalesce(not_null(v, "event_id"), F.lit(False)),
        "_m_event_time": parse_iso_instant(text(v, "event_ts")),
    })


def message_rows(parsed: DataFrame) -> DataFrame:
    """The public message columns of parsed records."""
    return parsed.select(*MESSAGE_COLUMNS)


def log_position(path: Column) -> tuple[Column, Column, Column]:
    """(topic, log partition, log offset) from a message path."""
    topic = F.substring_index(path, "/", 1)
    part = F.regexp_extract(path, r"/partition_([0-9]+)/", 1).try_cast("int")
    offset = F.regexp_extract(path, r"/([0-9]+)\.json$", 1).try_cast("bigint")
    return topic, part, offset
