"""Bronze staging: typed, normalised views of the raw sources.

Staging never drops rows; it enforces the declared column names and types,
so later layers can rely on them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera import schemas
from tessera.functions.columns import md5_key, ts_lit
from tessera.functions.privacy import mask_static

# Labels used in silver for missing seller and channel.
UNASSIGNED_SELLER = "UNASSIGNED"
UNKNOWN_CHANNEL = "DESCONHECIDO"


def stage_orders(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Cast raw orders to the staged contract; status trimmed of spaces and upper-cased.

    The amount becomes decimal(18,2) (half away from zero); every row is kept.
    """
    staged = raw.select(
        "pedido_id", "cliente_id", "data_pedido",
        F.col("valor_total").cast(schemas.MONEY).alias("valor_total"),
        F.upper(F.trim("status")).alias("status"),
        "vendedor_id", "canal_venda", "_loaded_at",
        ts_lit(as_of).alias("_ingested_at"),
    )
    return staged.to(schemas.STAGED_ORDERS)


def stage_customers(raw: DataFrame, as_of: datetime, unmask_pii: bool = False) -> DataFrame:
    """Cast raw customers and mask the CPF in place; every row is kept."""
    staged = raw.select(
        "cliente_id", "nome", mask_static("cpf", unmask=unmask_pii).alias("cpf"), "email",
        "data_cadastro", "_extracted_at", ts_lit(as_of).alias("_ingested_at"),
    )
    return staged.to(schemas.STAGED_CUSTOMERS)


def surrogate_keys(df: DataFrame) -> DataFrame:
    """Add unsalted MD5 keys of the order and customer ids."""
    return df.withColumns({"pedido_sk": md5_key("pedido_id"), "cliente_sk": md5_key("cliente_id")})


def fill_defaults(df: DataFrame) -> DataFrame:
    """NULL seller becomes UNASSIGNED and NULL channel DESCONHECIDO; empty strings stay."""
    return df.withColumns({
        "vendedor_id": F.coalesce("vendedor_id", F.lit(UNASSIGNED_SELLER)),
        "canal_venda": F.coalesce("canal_venda", F.lit(UNKNOWN_CHANNEL)),
    })
