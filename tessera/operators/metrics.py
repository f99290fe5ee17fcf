"""Gold metrics and table statistics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera import schemas
from tessera.functions.columns import ts_lit, year_month

GROSS_STATUSES = ["PAGO", "FATURADO"]
CANCELLED = "CANCELADO"
RETURNED = "DEVOLVIDO"
GOLD_GRAIN = ["ano_mes", "canal_venda", "cliente_sk"]


def _sum_when(cond, amount="valor_total"):
    # other rows add 0; NULL amounts add nothing; all-NULL terms give NULL
    return F.sum(F.when(cond, F.col(amount)).otherwise(F.lit(0)))


def monthly_revenue(silver: DataFrame, as_of: datetime) -> DataFrame:
    """Monthly revenue per (month, channel, customer) over non-open orders.

    Gross sums paid and invoiced amounts; net subtracts cancelled and
    returned amounts from gross (so they lower net although gross already
    leaves them out).  One hash aggregate with partial aggregation: the
    three sums and the count are computed in a single pass.
    """
    status = F.col("status")
    eligible = silver.where(status.isin(schemas.REVENUE_STATUSES))
    grouped = eligible.groupBy(
        year_month("data_pedido").alias("ano_mes"), "canal_venda", "cliente_sk"
    ).agg(
        _sum_when(status.isin(GROSS_STATUSES)).alias("_gross"),
        _sum_when(status == CANCELLED).alias("_cancelled"),
        _sum_when(status == RETURNED).alias("_returned"),
        F.count(F.lit(1)).alias("_n"),
    )
    money = schemas.MONEY
    return grouped.select(
        *GOLD_GRAIN,
        F.col("_gross").cast(money).alias("receita_bruta"),
        (F.col("_gross") - F.col("_cancelled") - F.col("_returned")).cast(money).alias("receita_liquida"),
        F.col("_cancelled").cast(money).alias("cancelamentos"),
        F.col("_returned").cast(money).alias("devolucoes"),
        F.col("_n").cast("int").alias("qtd_pedidos"),
        ts_lit(as_of).alias("_gold_loaded_at"),
    )


def price_stats(products: DataFrame, price: str = "preco_unitario") -> DataFrame:
    """One row: min, max and mean of the non-NULL prices, and the product count."""
    p = F.col(price)
    return products.agg(
        F.min(p).alias("min_price"), F.max(p).alias("max_price"), F.avg(p).alias("avg_price"),
        F.count(F.lit(1)).alias("rows"),
    )


def latest_month(gold: DataFrame) -> DataFrame:
    """One row: the greatest ano_mes (string order); NULL when gold is empty."""
    return gold.agg(F.max("ano_mes").alias("max_ano_mes"))


def distinct_values(df: DataFrame, column: str, count_name: str = "n") -> DataFrame:
    """Each distinct stored value (NULL and empty included) with its row count."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))


def top_revenue(gold: DataFrame, k: int = 10) -> DataFrame:
    """The k rows with the highest net revenue, ranked 1..k.

    Ties go to the grain in ascending order, NULL last.  ``orderBy().limit()``
    plans a per-partition top-k merged on one task, so only k rows per
    partition move; the rank is numbered over those k rows.
    """
    order = [F.col("receita_liquida").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in GOLD_GRAIN]
    top = gold.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(
        "rank", *GOLD_GRAIN, "receita_bruta", "receita_liquida", "cancelamentos", "devolucoes",
        "qtd_pedidos",
    )


def approx_quantiles(df: DataFrame, column: str, probabilities: list[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (values that occur in the data), rank error <= n / accuracy.

    ``percentile_approx`` merges per-partition sketches, so no data is sorted
    globally.
    """
    q = df.agg(F.percentile_approx(F.col(column), probabilities, accuracy).alias("_q"))
    # without any value there is no array of quantiles, but still a row for each
    rows = q.select("_q", F.posexplode(F.array(*[F.lit(float(p)) for p in probabilities])).alias("_at", "percentile"))
    return rows.select("percentile", F.get("_q", F.col("_at")).cast("double").alias("price"))


def approx_distinct_per_month(orders: DataFrame, date_col: str, id_col: str,
                              rsd: float = 0.01) -> DataFrame:
    """Per month: HyperLogLog++ estimate of distinct ids, and the exact row count."""
    dated = orders.where(F.col(date_col).isNotNull())
    return dated.groupBy(year_month(date_col).alias("ano_mes")).agg(
        F.approx_count_distinct(id_col, rsd).alias("customers"),
        F.count(F.lit(1)).alias("orders"),
    )
