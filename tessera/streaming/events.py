"""Event-level steps over parsed messages: envelope, event time, validation, payload shapes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import hour_text, ts_lit
from tessera.functions.privacy import CPF_MASK_PREFIX
from tessera.streaming.messages import is_object, typed

# Event types allowed in each topic (event family).
EVENT_TYPES = {
    "pedidos": ["PEDIDO_CRIADO", "PEDIDO_ATUALIZADO", "PEDIDO_CANCELADO", "PAGAMENTO_RECEBIDO", "PAGAMENTO_FALHOU"],
    "clientes": ["CLIENTE_CRIADO", "CLIENTE_ATUALIZADO", "CLIENTE_DESATIVADO"],
    "produtos": ["PRODUTO_CRIADO", "PRODUTO_ATUALIZADO", "PRODUTO_DESATIVADO", "ESTOQUE_ATUALIZADO"],
}
DEFAULT_SOURCE = "streaming-api"
UNKNOWN_TYPE = "UNKNOWN"
UNKNOWN_SOURCE = "unknown"

# Payload fields of each family and their types (text unless typed).
PAYLOAD_FIELDS = {
    "pedido": [
        ("pedido_id", "bigint"), ("cliente_id", "bigint"), ("sku_produto", "string"), ("quantidade", "int"),
        ("valor_total", "double"), ("status", "string"), ("status_anterior", "string"),
        ("status_novo", "string"), ("valor", "double"), ("metodo_pagamento", "string"),
    ],
    "cliente": [
        ("cliente_id", "bigint"), ("nome", "string"), ("email", "string"), ("cpf", "string"),
        ("ativo", "boolean"), ("campos_alterados", "array<string>"),
    ],
    "produto": [
        ("produto_id", "bigint"), ("sku_produto", "string"), ("nome_produto", "string"),
        ("categoria", "string"), ("fabricante", "string"), ("preco_unitario", "double"),
        ("campos_alterados", "array<string>"), ("quantidade_anterior", "int"), ("quantidade_nova", "int"),
    ],
}
# The topic each payload family belongs to.
FAMILY_TOPIC = {"pedido": "pedidos", "cliente": "clientes", "produto": "produtos"}


def processing_time(rows: DataFrame, name: str) -> DataFrame:
    """Add the processing time as column ``name``.

    As an array element it is data to the compiled query.  As a plain constant it is
    part of the code, which would then be compiled anew for every micro-batch.
    """
    return rows.select("*", F.explode(F.array(F.current_timestamp())).alias(name))


def envelope(parsed: DataFrame, ingested_at: datetime | None = None) -> DataFrame:
    """Add the landing envelope columns.

    ``_event_id`` is the key, or ``msg_<offset>`` when the key is NULL or
    empty (not unique across topics); type and source default only when
    the field is absent.  ``_ingested_at`` is the processing time unless a
    fixed instant is given.
    """
    key = F.col("key")
    stamped = processing_time(parsed, "_ingested_at") if ingested_at is None else \
        parsed.withColumn("_ingested_at", ts_lit(ingested_at))
    return stamped.withColumns({
        "_event_id": F.when(key.isNull() | (key == ""), F.concat(F.lit("msg_"), F.col("offset").cast("string")))
        .otherwise(key),
        "_event_type": F.when(F.col("_m_has_event_type"), F.col("event_type")).otherwise(F.lit(UNKNOWN_TYPE)),
        "_source": F.when(F.col("_m_has_source"), F.col("source")).otherwise(F.lit(UNKNOWN_SOURCE)),
        "_partition": F.col("partition"),
        "_offset": F.col("offset"),
        "_topic": F.col("topic"),
    })


def event_time_partitions(parsed: DataFrame) -> DataFrame:
    """Keep rows whose event time parses; add event_time, its UTC date and two-digit hour."""
    t = F.col("_m_event_time")
    return parsed.where(t.isNotNull()).withColumns({
        "event_time": t, "event_date": F.to_date(t), "event_hour": hour_text(t),
    })


def _allowed_type() -> Column:
    cond = F.lit(False)
    for topic, types in EVENT_TYPES.items():
        cond = cond | ((F.col("topic") == topic) & F.col("event_type").isin(types))
    return F.coalesce(cond, F.lit(False))


def validation(parsed: DataFrame) -> DataFrame:
    """Add ``reasons`` (sorted), ``is_valid`` and ``source_out`` by the per-family event rules."""
    checks = [
        ("missing_event_id", ~F.col("_m_has_event_id")),
        ("bad_event_type", ~_allowed_type()),
        ("bad_event_ts", F.col("_m_event_time").isNull()),
        ("bad_payload", ~is_object(F.col("_m_payload"))),
        ("bad_source", F.col("_m_has_source") & ~F.col("_m_source_is_text")),
    ]
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    reasons = F.array_sort(F.filter(flagged, lambda x: x.isNotNull()))
    return parsed.withColumns({
        "reasons": reasons,
        "is_valid": F.size(reasons) == 0,
        "source_out": F.when(F.col("_m_has_source"), F.col("source")).otherwise(F.lit(DEFAULT_SOURCE)),
    })


def rejected_rows(checked: DataFrame) -> DataFrame:
    """The rejected messages of ``validation`` with their reasons, as a quarantine table keeps them."""
    return processing_time(checked.where(~F.col("is_valid")), "_quarantined_at").select(
        "path", "topic", "partition", "offset", "event_id", "event_type", "reasons", "_quarantined_at")


def payload_columns(parsed: DataFrame) -> DataFrame:
    """One typed struct per family; only the row's own family is filled, and only for object payloads."""
    p = F.col("_m_payload")
    obj = is_object(p)
    structs = {}
    for family, fields in PAYLOAD_FIELDS.items():
        s = F.struct(*[typed(p, name, type_).alias(name) for name, type_ in fields])
        structs[family] = F.when(obj & (F.col("topic") == FAMILY_TOPIC[family]), s)
    return parsed.withColumns(structs)


# A CPF value inside JSON text: "cpf": "<text>" (escapes allowed) or "cpf": <number>.
# The second group takes the last two characters of the value.
_CPF_STRING = r'("cpf"\s*:\s*")(?:[^"\\]|\\.)*?((?:[^"\\]|\\.){0,2})"'
_CPF_NUMBER = r'("cpf"\s*:\s*)-?[0-9][0-9.eE+\-]*?([0-9.eE+\-]{0,2})(?=\s*[,}])'

# A CPF held in an array or object, which may hold further ones two levels deep.
_FLAT = r'"(?:[^"\\]++|\\.)*+"|[^"\[\]{}]++'
_INNER = rf'[\[{{](?:{_FLAT})*+[\]}}]'
_CPF_NESTED = rf'("cpf"\s*:\s*)[\[{{](?:{_FLAT}|{_INNER})*+[\]}}]'


def mask_payload_cpf(payload: Column) -> Column:
    """Replace CPF values inside a JSON payload with the static mask.

    The value becomes '***.***.***-' plus its last two characters; a number
    is masked the same way and becomes text.  An array or object becomes the bare
    prefix.  Other fields are untouched and a JSON null stays null.
    """
    masked = F.regexp_replace(payload, _CPF_STRING, "$1" + CPF_MASK_PREFIX + '$2"')
    masked = F.regexp_replace(masked, _CPF_NUMBER, '$1"' + CPF_MASK_PREFIX + '$2"')
    return F.regexp_replace(masked, _CPF_NESTED, '$1"' + CPF_MASK_PREFIX + '"')


LANDED_COLUMNS = [
    "_topic", "event_id", "event_type", "event_ts", "payload", "source", "correlation_id",
    "_event_id", "_event_type", "_source", "_partition", "_offset", "_ingested_at", "event_date", "event_hour",
]


def landed_rows(parsed: DataFrame, ingested_at: datetime | None = None) -> DataFrame:
    """Parsed messages as landed rows: envelope, parsed event time, date and hour."""
    rows = event_time_partitions(envelope(parsed, ingested_at))
    return rows.withColumn("event_ts", F.col("event_time")).select(*LANDED_COLUMNS)


def schema_drift(parsed: DataFrame) -> DataFrame:
    """Per (topic, event type, top-level payload field): messages, share and first/last seen."""
    objects = parsed.where(is_object(F.col("_m_payload")))
    keyed = objects.select("topic", "event_type", "timestamp",
                           F.explode(F.array_distinct(F.json_object_keys("payload"))).alias("field"))
    fields = keyed.groupBy("topic", "event_type", "field").agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"))
    totals = objects.groupBy("topic", "event_type").agg(F.count(F.lit(1)).alias("_rows"))
    cond = [fields["topic"].eqNullSafe(totals["topic"]), fields["event_type"].eqNullSafe(totals["event_type"])]
    return fields.join(totals, on=cond, how="left").select(
        fields["topic"], fields["event_type"], "field", "messages",
        (F.col("messages") / F.col("_rows")).alias("share"), "first_seen", "last_seen")
