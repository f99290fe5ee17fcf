"""Gold marts that join orders with customers, payments and products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schemas
from tessera.functions.columns import hour_text, md5_key
from tessera.operators.metrics import GROSS_STATUSES
from tessera.plans import orders as o
from tessera.plans.customers import customer_history_snapshot
from tessera.plans.event_feeds import register_id
from tessera.plans.events import parsed_messages, raw_messages
from tessera.plans.products import raw_products
from tessera.session import DATA_NOW, new_work_dir
from tessera.streaming import dedup, landing
from tessera.streaming.events import payload_columns, validation
from tessera.streaming.messages import parse_messages

TOTAL = "decimal(28,2)"


def _amount(column: str) -> F.Column:
    return F.coalesce(F.col(column).try_cast(schemas.MONEY), F.lit(0).cast(schemas.MONEY))


def order_events(parsed: DataFrame) -> DataFrame:
    """Order messages with their typed payload, validity and what tells copies apart."""
    rows = payload_columns(validation(parsed.where(F.col("topic") == "pedidos")))
    return rows.select("topic", "event_id", *dedup.COPY_ORDER, "event_type", "is_valid",
                       F.col("_m_event_time").alias("event_time"), "pedido.pedido_id", "pedido.sku_produto",
                       "pedido.quantidade", "pedido.valor_total", "pedido.valor")


# ---------------------------------------------------------------- customers


def customer_mart(versions: DataFrame, silver: DataFrame) -> DataFrame:
    """One row per customer of the register or of silver.

    Orders are counted per customer and channel first, so that a customer with a large
    share of all orders is reduced before the joins.  Open orders do not count.
    """
    newest = F.max(F.struct("dbt_valid_from", "nome", "cpf", "email", F.col("dbt_valid_to").isNull().alias("ativo"))).alias("v")
    register = (versions.where(F.col("cliente_id").isNotNull()).groupBy("cliente_id").agg(newest)
                .select(md5_key("cliente_id").alias("cliente_sk"), "cliente_id", "v.nome", "v.cpf", "v.email", "v.ativo"))
    counted = F.coalesce(o.eligible(), F.lit(False))
    signed = F.when(F.col("status").isin(GROSS_STATUSES), _amount("valor_total")).otherwise(-_amount("valor_total"))
    day = F.when(counted, F.col("data_pedido"))
    channels = silver.where(F.col("cliente_sk").isNotNull()).groupBy("cliente_sk", "canal_venda").agg(
        F.count_if(counted).alias("n"), F.sum(F.when(counted, signed)).alias("net"),
        F.min(day).alias("first"), F.max(day).alias("last"))
    favourite = F.min(F.when(F.col("n") > 0, F.struct((-F.col("n")).alias("order"), "canal_venda")))
    orders = channels.groupBy("cliente_sk").agg(
        F.sum("n").alias("pedidos"), F.sum("net").alias("receita_liquida"), F.min("first").alias("primeiro_pedido"),
        F.max("last").alias("ultimo_pedido"), favourite["canal_venda"].alias("canal_preferido"))
    return register.join(orders, "cliente_sk", "full_outer").select(
        "cliente_sk", "cliente_id", "nome", "cpf", "email", "ativo", F.coalesce("pedidos", F.lit(0)).cast("bigint").alias("pedidos"),
        F.coalesce("receita_liquida", F.lit(0)).cast(TOTAL).alias("receita_liquida"),
        "primeiro_pedido", "ultimo_pedido", "canal_preferido")


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the gold customer table: register data with masked CPF, and order history."""
    silver = o.silver_rows(o.stage_orders_job(spark, data_dir), DATA_NOW)
    location = f"{new_work_dir(spark, 'customers')}/gold/gld_clientes"
    customer_mart(customer_history_snapshot(spark, data_dir), silver).write.parquet(location)
    return spark.read.parquet(location)


# ---------------------------------------------------------------- payments


def reconcile_payments(silver: DataFrame, events: DataFrame) -> DataFrame:
    """Payments received and failed per order beside the order's amount; each event once in ``events``."""
    received = F.col("event_type") == "PAGAMENTO_RECEBIDO"
    failed = F.col("event_type") == "PAGAMENTO_FALHOU"
    payments = (events.where(F.col("is_valid") & (received | failed) & (F.col("pedido_id") > 0))
                .groupBy(register_id("P", F.col("pedido_id")).alias("pedido_id"))
                .agg(F.count_if(received).alias("pagamentos"), F.count_if(failed).alias("falhas"),
                     F.sum(F.when(received, _amount("valor"))).alias("recebido")))
    orders = silver.where(F.col("pedido_id").isNotNull()).select("pedido_id", "status", "valor_total", F.lit(True).alias("em_silver"))
    both = orders.join(payments, "pedido_id", "full_outer").withColumn(
        "recebido", F.coalesce("recebido", F.lit(0)).cast(TOTAL))
    return both.select(
        "pedido_id", F.coalesce("em_silver", F.lit(False)).alias("em_silver"), "status", "valor_total",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("pagamentos", "falhas")], "recebido",
        (F.col("recebido") - F.col("valor_total")).cast(TOTAL).alias("diferenca"))


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments of the event log against silver orders, order by order."""
    silver = o.silver_rows(o.stage_orders_job(spark, data_dir), DATA_NOW)
    return reconcile_payments(silver, dedup.keep_earliest(order_events(parsed_messages(spark, data_dir))))


# ---------------------------------------------------------------- hourly sales


def hourly_sales(events: DataFrame, products: DataFrame) -> DataFrame:
    """New orders per event hour and product category; each event once in ``events``.

    Events are added up per hour and SKU before they meet the register.
    """
    at = F.col("event_time")
    skus = (events.where(F.col("is_valid") & (F.col("event_type") == "PEDIDO_CRIADO"))
            .groupBy(F.to_date(at).alias("event_date"), hour_text(at).alias("event_hour"), "sku_produto")
            .agg(F.count(F.lit(1)).alias("pedidos"), F.sum(F.coalesce("quantidade", F.lit(0))).alias("itens"),
                 F.sum(_amount("valor_total")).alias("receita")))
    categories = (products.where(F.col("sku_produto").isNotNull() & F.col("produto_id").isNotNull()).groupBy("sku_produto")
                  .agg(F.min(F.struct("produto_id", "categoria"))["categoria"].alias("categoria")))
    return (skus.join(categories, "sku_produto", "left").groupBy("event_date", "event_hour", "categoria")
            .agg(F.sum("pedidos").alias("pedidos"), F.sum("itens").alias("itens"), F.sum("receita").cast(TOTAL).alias("receita")))


def stream_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order events of the log into a table and report sales per hour and category from it."""
    work = new_work_dir(spark, "hourly-sales")
    landing.write_log(raw_messages(spark, data_dir), f"{work}/log")
    events = order_events(parse_messages(landing.read_log_stream(spark, f"{work}/log"), DATA_NOW))
    landing.run_to_end([dedup.start_copies(events, f"{work}/silver/order_events", f"{work}/checkpoints/order_events")])
    return hourly_sales(dedup.read_kept(spark, f"{work}/silver/order_events", events.schema), raw_products(spark, data_dir))
