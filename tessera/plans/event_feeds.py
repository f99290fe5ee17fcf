"""Feeds of landed events into the silver layer: order states, the customer history and the product register."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schemas
from tessera.functions.columns import ts_lit
from tessera.functions.privacy import mask_static
from tessera.operators.history import VersionColumns, extract_runs, timeline_versions
from tessera.operators.staging import fill_defaults, stage_customers
from tessera.plans import orders as o
from tessera.plans.customers import CHECK_COLS, HISTORY_VALUES, raw_customers
from tessera.plans.events import parsed_messages
from tessera.plans.products import raw_products
from tessera.session import DATA_NOW, new_work_dir
from tessera.sources.tables import PartitionedTable, cut_lineage
from tessera.streaming.events import payload_columns, validation


def valid_events(parsed: DataFrame, topic: str) -> DataFrame:
    """The valid events of one topic with their typed payload columns."""
    return payload_columns(validation(parsed).where(F.col("is_valid") & (F.col("topic") == topic)))


def register_id(prefix: str, number: Column) -> Column:
    """An event's numeric id as the registers write it: a letter and at least 10 digits."""
    return F.when(number.isNotNull(), F.format_string(f"{prefix}%010d", number))


def order_changes(events: DataFrame) -> DataFrame:
    """(pedido_id, state, created) of each valid order event; payments give neither.

    Both structs start with event time and path, so the greatest is the latest.
    """
    order, event_type = F.col("pedido"), F.col("event_type")
    created = event_type == "PEDIDO_CRIADO"
    status = F.upper(F.trim(F.when(created, order["status"]).when(
        event_type.isin("PEDIDO_ATUALIZADO", "PEDIDO_CANCELADO"), order["status_novo"])))
    at = [F.col("_m_event_time").alias("at"), F.col("path")]
    return events.where(order["pedido_id"] > 0).select(
        register_id("P", order["pedido_id"]).alias("pedido_id"),
        F.when(status.isNotNull(), F.struct(*at, status.alias("status"))).alias("state"),
        F.when(created, F.struct(
            *at, F.md5(register_id("C", order["cliente_id"])).alias("cliente_sk"),
            order["valor_total"].try_cast(schemas.MONEY).alias("valor_total"))).alias("created"))


def feed_orders(changes: DataFrame, table: PartitionedTable, as_of) -> DataFrame:
    """Give known orders their latest status and add created ones.

    Returns the changes of orders that are still unknown; add them to the changes of a
    later run.  Orders that already have their status are not rewritten, so feeding
    the same changes again leaves the table as it is.
    """
    latest = cut_lineage(changes.groupBy("pedido_id").agg(F.max("state").alias("state"), F.max("created").alias("created")))
    silver = table.read(changes.sparkSession)
    known = silver.join(latest, "pedido_id").where(
        F.col("state").isNotNull() & ~F.col("state.status").eqNullSafe(F.col("status")))
    unknown = cut_lineage(latest.join(silver.select("pedido_id"), "pedido_id", "left_anti"))
    added = fill_defaults(unknown.where(F.col("created").isNotNull()).select(
        F.md5("pedido_id").alias("pedido_sk"), "pedido_id", "created.cliente_sk",
        F.to_date("created.at").alias("data_pedido"), "created.valor_total", "state.status",
        F.lit(None).cast("string").alias("vendedor_id"), F.lit(None).cast("string").alias("canal_venda"),
        ts_lit(as_of).alias("_dbt_valid_from"), F.lit(None).cast("timestamp").alias("_dbt_valid_to")))
    updated = known.withColumn("status", F.col("state.status")).select(*silver.columns)
    table.merge(updated.unionByName(added).to(schemas.SILVER_ORDERS), ["pedido_id"])
    return unknown.where(F.col("created").isNull() & F.col("state").isNotNull())


def customer_entries(events: DataFrame) -> DataFrame:
    """One dated entry per customer and instant (the event with the greatest path), CPF masked."""
    customer = F.col("cliente")
    entry = F.struct("path", (F.col("event_type") == "CLIENTE_DESATIVADO").alias("ends"), customer["nome"].alias("nome"),
                     mask_static(customer["cpf"]).alias("cpf"), customer["email"].alias("email"))
    return (events.where(customer["cliente_id"] > 0)
            .groupBy(register_id("C", customer["cliente_id"]).alias("cliente_id"), F.col("_m_event_time").alias("at"))
            .agg(F.max(entry).alias("entry")).select("cliente_id", "at", "entry.ends", *[f"entry.{c}" for c in CHECK_COLS]))


def landed_customers_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer history from both the daily extracts and the landed customer events.

    An extract counts before events of the same instant, and closes customers it lacks.
    """
    raw = raw_customers(spark, data_dir).where(F.col("_extracted_at").isNotNull())
    runs = [run for _, run in extract_runs(raw, "_extracted_at")]
    instants = F.array(*[ts_lit(run) for run in runs]).cast("array<timestamp>")
    own_run = F.array_min(F.filter(instants, lambda run: run >= F.col("_extracted_at")))
    extracts = (stage_customers(raw, DATA_NOW).groupBy("cliente_id", own_run.alias("at"))
                .agg(F.max(F.struct(*HISTORY_VALUES)).alias("v"))
                .select("cliente_id", "at", F.lit(False).alias("ends"), *[f"v.{c}" for c in CHECK_COLS]))
    landed = customer_entries(valid_events(parsed_messages(spark, data_dir), "clientes"))
    entries = extracts.unionByName(landed.where(~F.array_contains(instants, F.col("at"))))
    path = f"{new_work_dir(spark, 'customer-feed')}/slv_clientes_history"
    timeline_versions(entries, "cliente_id", CHECK_COLS, runs, VersionColumns.prefixed("dbt_")).write.parquet(path)
    return spark.read.parquet(path)


def landed_events_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed landed order and customer events into silver; returns the silver orders.

    Status events of orders that nobody has created yet are kept beside the table.
    """
    landed_customers_to_silver(spark, data_dir)
    work = new_work_dir(spark, "events-silver")
    table = o.silver_table(f"{work}/slv_vendas__pedidos")
    o.build_silver(o.raw_orders(spark, data_dir), table, DATA_NOW)
    waiting = feed_orders(order_changes(valid_events(parsed_messages(spark, data_dir), "pedidos")), table, DATA_NOW)
    waiting.write.parquet(f"{work}/waiting_order_events")
    return table.read(spark)


PRODUCT_DETAILS = ["sku_produto", "nome_produto", "categoria", "fabricante", "preco_unitario"]


def product_states(register: DataFrame, events: DataFrame) -> DataFrame:
    """The product register with the latest details, active flag and stock (and its time) that valid events give.

    Latest is by event time, then path, so neither late nor repeated events change the result.
    """
    product, event_type = F.col("produto"), F.col("event_type")
    at = [F.col("_m_event_time").alias("at"), F.col("path")]
    is_stock = event_type == "ESTOQUE_ATUALIZADO"
    latest = events.where(product["produto_id"].isNotNull()).groupBy(product["produto_id"].alias("produto_id")).agg(
        F.max(F.struct(*at, *[product[c].alias(c) for c in PRODUCT_DETAILS])).alias("event"),
        F.max(F.when(~is_stock, F.struct(*at, (event_type != "PRODUTO_DESATIVADO").alias("ativo")))).alias("state"),
        F.max(F.when(is_stock, F.struct(*at, product["quantidade_nova"].alias("estoque")))).alias("stock"))
    known = register.where(F.col("produto_id").isNotNull()).groupBy("produto_id").agg(
        F.max(F.struct(*PRODUCT_DETAILS)).alias("stored"))
    details = [F.when(F.col("event").isNotNull(), F.col(f"event.{c}")).otherwise(F.col(f"stored.{c}")).alias(c)
               for c in PRODUCT_DETAILS]
    return known.join(latest, "produto_id", "full_outer").select(
        "produto_id", *details, F.coalesce("state.ativo", F.lit(True)).alias("ativo"),
        F.col("stock.estoque").alias("estoque"), F.col("event.at").alias("atualizado_em"), F.col("stock.at").alias("estoque_em"))


def current_products(register: DataFrame, events: DataFrame) -> DataFrame:
    """The silver product table: ``product_states`` without the time of the stock count."""
    return product_states(register, events).drop("estoque_em")


def landed_products_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the silver product table: the register brought up to date by landed events."""
    path = f"{new_work_dir(spark, 'product-feed')}/slv_produtos"
    events = valid_events(parsed_messages(spark, data_dir), "produtos")
    current_products(raw_products(spark, data_dir), events).write.parquet(path)
    return spark.read.parquet(path)
