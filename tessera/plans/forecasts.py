"""Tables that forecasts start from: churn features per customer and month, and how long stock lasts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schemas
from tessera.functions.columns import date_lit, md5_key, shift_month, ts_lit
from tessera.operators.metrics import GROSS_STATUSES
from tessera.operators.staging import stage_orders
from tessera.plans import orders as o
from tessera.plans.event_feeds import product_states, valid_events
from tessera.plans.events import parsed_messages
from tessera.plans.marts import TOTAL, order_events
from tessera.plans.products import raw_products
from tessera.session import DATA_NOW, new_work_dir
from tessera.streaming import dedup

CHURN_DAYS = 90
CHURN_CUTOFFS = [date.fromisoformat(f"{shift_month('2025-08', i)}-01") for i in range(12)]
LOST_STATUSES = ["CANCELADO", "DEVOLVIDO"]
SALES_DAYS = 7


def churn_table(staged: DataFrame, cutoffs: Sequence[date], today: date, days: int = CHURN_DAYS) -> DataFrame:
    """Per cutoff day and customer with a purchase known then: order features, and whether no purchase followed.

    An order counts at a cutoff as its newest row loaded before that day describes it, so
    nothing that landed later reaches a feature.  The label looks at the newest row of all,
    and is NULL while its ``days`` are not over by ``today``.  All cutoffs come from one
    pass: the newest row is kept per order and loading period, and holds for the cutoffs up to
    the order's next period.  Orders of a customer that agree in day, kind and cutoffs are added
    up before the customer's rows meet, and only there is a row repeated for each of its cutoffs.
    """
    n = len(cutoffs)
    period = F.lit(n)  # loaded on or after the last cutoff
    for i in reversed(range(n)):
        period = F.when(F.col("_loaded_at") < date_lit(cutoffs[i]).cast("timestamp"), i).otherwise(period)
    newest = F.max(F.struct(*o.SILVER_PICK)).alias("row")
    versions = (staged.groupBy("pedido_id", period.alias("period")).agg(newest)
                .groupBy("pedido_id").agg(F.collect_list(F.struct("period", "row")).alias("versions")))

    def known(last):
        return F.array_max(F.transform(F.filter("versions", lambda v: v["period"] <= last), lambda v: v["row"]))

    def state(first, last, later: bool):
        row = known(n if later else first)
        return F.struct(first.alias("first"), last.alias("last"), F.lit(later).alias("later"),
                        *[row[c].alias(c) for c in ("cliente_id", "data_pedido", "status", "valor_total")])

    def next_period(v):
        return F.coalesce(F.array_min(F.filter(F.col("versions")["period"], lambda p: p > v["period"])), F.lit(n))

    # before a cutoff what was known then, from it on what is known now
    states = F.concat(F.transform(F.filter("versions", lambda v: v["period"] < n), lambda v: state(v["period"], next_period(v) - 1, False)),
                      F.array(state(F.lit(0), F.lit(n - 1), True)))
    bought = F.col("status").isin(GROSS_STATUSES)
    orders = (versions.select(F.inline(states))
              .where(F.col("cliente_id").isNotNull() & (bought | (~F.col("later") & F.col("status").isin(LOST_STATUSES))))
              .groupBy("cliente_id", "data_pedido", "first", "last", "later", bought.alias("bought"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("valor_total", F.lit(0).cast(schemas.MONEY))).alias("amount")))
    days_of_cutoffs = F.slice(F.array(*[date_lit(cutoff) for cutoff in cutoffs]), F.col("first") + 1, F.col("last") - F.col("first") + 1)
    rows = orders.repartition("cliente_id").select("*", F.explode(days_of_cutoffs).alias("corte"))
    age = F.datediff("corte", "data_pedido")
    rows = rows.where(F.when(F.col("later"), (age <= 0) & (age > -days)).otherwise(age > 0))
    before, recent = ~F.col("later"), age <= days

    def total(condition, value: str):
        return F.coalesce(F.sum(F.when(condition, F.col(value))), F.lit(0))

    found = rows.groupBy("corte", "cliente_id").agg(
        total(before & F.col("bought"), "n").alias("compras"),
        F.min(F.when(before & F.col("bought"), age)).alias("dias_sem_compra"),
        total(before & F.col("bought") & recent, "n").alias("compras_90d"),
        total(before & F.col("bought") & recent, "amount").cast(TOTAL).alias("receita_90d"),
        total(before & ~F.col("bought") & recent, "n").alias("perdas_90d"),
        total(~before, "n").alias("_next"))
    over = F.date_add("corte", days) <= date_lit(today)
    return found.where("compras > 0").select(
        "corte", md5_key("cliente_id").alias("cliente_sk"), "compras", "dias_sem_compra", "compras_90d", "receita_90d", "perdas_90d",
        F.when(over, F.col("_next") == 0).alias("churn"))


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the training table of the churn model, one row per month and known buyer."""
    location = f"{new_work_dir(spark, 'churn')}/gold/churn_features"
    staged = stage_orders(o.raw_orders(spark, data_dir), DATA_NOW)
    churn_table(staged, CHURN_CUTOFFS, DATA_NOW.date()).write.partitionBy("corte").parquet(location)
    return spark.read.parquet(location).select(
        "corte", "cliente_sk", "compras", "dias_sem_compra", "compras_90d", "receita_90d", "perdas_90d", "churn")


def coverage(products: DataFrame, events: DataFrame, now, days: int = SALES_DAYS) -> DataFrame:
    """What is left of each product after the sales since its last stock count, and for how many days.

    ``events`` holds each order event once.  A sale belongs to the product with its SKU, the
    one with the lowest id if there are several.
    """
    sales = (events.where(F.col("is_valid") & (F.col("event_type") == "PEDIDO_CRIADO") & F.col("sku_produto").isNotNull())
             .select("sku_produto", "event_time", F.coalesce("quantidade", F.lit(0)).cast("bigint").alias("quantidade")))
    owners = products.groupBy("sku_produto").agg(F.min(F.struct("produto_id", "estoque_em")).alias("owner"))
    week = F.col("event_time").between(ts_lit(now - timedelta(days=days)), ts_lit(now))
    sold = (sales.join(owners.select("sku_produto", "owner.*"), "sku_produto").groupBy("produto_id")
            .agg(F.sum(F.when(week, F.col("quantidade"))).alias("vendidos"),
                 F.sum(F.when(F.col("event_time") > F.col("estoque_em"), F.col("quantidade"))).alias("desde")))
    rows = products.join(sold, "produto_id", "left").select(
        "produto_id", "estoque", "estoque_em", F.coalesce("vendidos", F.lit(0)).cast("bigint").alias("vendidos_7d"),
        (F.col("estoque") - F.coalesce("desde", F.lit(0))).cast("bigint").alias("saldo"))
    lasts = F.when(F.col("saldo") <= 0, 0.0).when(F.col("vendidos_7d") > 0, days * F.col("saldo") / F.col("vendidos_7d"))
    return rows.select("*", (F.col("saldo") <= 0).alias("ruptura"),
                       F.when(F.col("saldo").isNotNull(), lasts).cast("double").alias("cobertura_dias"))


def stock_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock report: what is left of each product, which ones have run out, and how long the rest lasts."""
    parsed = parsed_messages(spark, data_dir)
    products = product_states(raw_products(spark, data_dir), valid_events(parsed, "produtos"))
    return coverage(products, dedup.keep_earliest(order_events(parsed)), DATA_NOW)
