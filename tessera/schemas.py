"""Declared schemas of the raw sources and of the layers built from them."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, TS = T.StringType(), T.DateType(), T.TimestampType()
MONEY = T.DecimalType(18, 2)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_ORDERS = struct(
    ("pedido_id", S), ("cliente_id", S), ("data_pedido", D), ("valor_total", T.DoubleType()),
    ("status", S), ("vendedor_id", S), ("canal_venda", S), ("_loaded_at", TS),
)

RAW_CUSTOMERS = struct(
    ("cliente_id", S), ("nome", S), ("cpf", S), ("email", S), ("data_cadastro", D),
    ("_extracted_at", TS),
)

RAW_PRODUCTS = struct(
    ("produto_id", T.LongType()), ("sku_produto", S), ("nome_produto", S), ("categoria", S),
    ("fabricante", S), ("preco_unitario", T.DoubleType()),
)

PRODUCT_SEED = struct(
    ("id", T.IntegerType()), ("produto_id", S), ("descricao", S), ("categoria", S),
    ("preco_atual", T.DoubleType()),
)

EVENT_MESSAGES = struct(("path", S), ("body", S), ("_file_modified_at", TS))

CONSUMER_OFFSETS = struct(
    ("group_id", S), ("topic", S), ("log_partition", T.IntegerType()),
    ("next_offset", T.LongType()), ("committed_at", TS),
)

TEST_RESULTS = struct(
    ("run_id", S), ("seq", T.IntegerType()), ("unique_id", S), ("status", S), ("message", S),
    ("failures", T.LongType()), ("execution_time", T.DoubleType()), ("finished_at", TS),
)

ALERT_RULES = struct(
    ("name", S), ("test", S), ("severity", S), ("window", S), ("reason", S),
    ("sources", T.ArrayType(S)), ("warn_hours", T.IntegerType()), ("error_hours", T.IntegerType()),
)

LANDING_FILES = struct(("path", S), ("size_bytes", T.LongType()), ("modified_at", TS))

# Staged (bronze) orders: the contract enforced by stage_orders.
STAGED_ORDERS = struct(
    ("pedido_id", S), ("cliente_id", S), ("data_pedido", D), ("valor_total", MONEY),
    ("status", S), ("vendedor_id", S), ("canal_venda", S), ("_loaded_at", TS),
    ("_ingested_at", TS),
)

STAGED_CUSTOMERS = struct(
    ("cliente_id", S), ("nome", S), ("cpf", S), ("email", S), ("data_cadastro", D),
    ("_extracted_at", TS), ("_ingested_at", TS),
)

SILVER_ORDERS = struct(
    ("pedido_sk", S), ("pedido_id", S), ("cliente_sk", S), ("data_pedido", D),
    ("valor_total", MONEY), ("status", S), ("vendedor_id", S), ("canal_venda", S),
    ("_dbt_valid_from", TS), ("_dbt_valid_to", TS),
)

GOLD_REVENUE = struct(
    ("ano_mes", S), ("canal_venda", S), ("cliente_sk", S), ("receita_bruta", MONEY),
    ("receita_liquida", MONEY), ("cancelamentos", MONEY), ("devolucoes", MONEY),
    ("qtd_pedidos", T.IntegerType()), ("_gold_loaded_at", TS),
)

# The declared contract of the raw order source, as the bronze model states it.
ORDERS_CONTRACT = struct(
    ("pedido_id", S), ("cliente_id", S), ("data_pedido", D), ("valor_total", MONEY),
    ("status", S), ("canal_venda", S), ("vendedor_id", S),
)

# Order statuses accepted in staged orders.
ORDER_STATUSES = ["ABERTO", "PAGO", "FATURADO", "CANCELADO", "DEVOLVIDO"]
# Statuses that count in revenue (open orders are left out).
REVENUE_STATUSES = ["PAGO", "FATURADO", "CANCELADO", "DEVOLVIDO"]

# Landed event rows.
LANDED_EVENTS = struct(
    ("_topic", S), ("event_id", S), ("event_type", S), ("event_ts", TS), ("payload", S),
    ("source", S), ("correlation_id", S), ("_event_id", S), ("_event_type", S), ("_source", S),
    ("_partition", T.IntegerType()), ("_offset", T.LongType()), ("_ingested_at", TS),
    ("event_date", D), ("event_hour", S),
)
