"""Order jobs: bronze staging, silver orders and the gold monthly revenue table.

Silver keeps one row per order id and is stored partitioned by order date;
an incremental run merges a lookback window of recent orders, rewriting
only the days those orders (or their previous versions) live in.  Gold
is stored partitioned by ``ano_mes``; an incremental run recomputes the
months from the watermark on and upserts them on the grain.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schemas
from tessera.functions.columns import ts_lit, year_month
from tessera.operators import quality as q
from tessera.operators.dedup import latest_per_key
from tessera.operators.incremental import (
    latest_target_month, lookback_filter, month_watermark, month_watermark_filter,
)
from tessera.operators.merge import upsert
from tessera.operators.metrics import GOLD_GRAIN, approx_distinct_per_month, monthly_revenue, top_revenue
from tessera.operators.staging import fill_defaults, stage_orders, surrogate_keys
from tessera.session import DATA_NOW, FIRST_RUN, new_work_dir, use_utc
from tessera.sources.files import (
    file_row_counts, parquet_source_scan, read_source, source_path, write_chunked_parquet,
)
from tessera.sources.tables import PartitionedTable, PendingWrite, commit_together
from tessera.sources.views import publish_view

ORDERS = "pedidos_vendas"
CORRECTIONS = "pedidos_correcoes"
CORRECTION_RUN = DATA_NOW + timedelta(days=1)
# Newest row of an order: latest date (NULL last), latest load, then the
# greatest value of each remaining column in turn.
SILVER_PICK = ["data_pedido", "_loaded_at", "valor_total", "status", "vendedor_id", "canal_venda", "cliente_id"]
SILVER_LOOKBACK_DAYS = 3
GOLD_WATERMARK_MONTHS = 3


def raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_source(spark, data_dir, ORDERS, schemas.RAW_ORDERS)


def silver_table(path: str, versions: str | None = None) -> PartitionedTable:
    """Silver orders, stored partitioned by order date (a merge rewrites only touched days)."""
    return PartitionedTable(path, schemas.SILVER_ORDERS, "pedido_dia",
                            derive=lambda: F.date_format("data_pedido", "yyyy-MM-dd"), versions=versions)


def gold_table(path: str, versions: str | None = None) -> PartitionedTable:
    return PartitionedTable(path, schemas.GOLD_REVENUE, "ano_mes", versions=versions)


def lake_tables(root: str) -> tuple[PartitionedTable, PartitionedTable]:
    """Silver and gold under ``root``, which change together."""
    versions = f"{root}/versions"
    return (silver_table(f"{root}/silver/slv_vendas__pedidos", versions),
            gold_table(f"{root}/gold/gld_vendas__receita_mensal", versions))


def silver_rows(staged: DataFrame, as_of: datetime) -> DataFrame:
    """Staged orders to silver rows: newest row per order, keys, defaults, run stamp."""
    latest = latest_per_key(staged.drop("_ingested_at"), ["pedido_id"], SILVER_PICK)
    rows = fill_defaults(surrogate_keys(latest))
    return rows.select(
        "pedido_sk", "pedido_id", "cliente_sk", "data_pedido", "valor_total", "status",
        "vendedor_id", "canal_venda", ts_lit(as_of).alias("_dbt_valid_from"),
        F.lit(None).cast("timestamp").alias("_dbt_valid_to"),
    ).to(schemas.SILVER_ORDERS)


def build_silver(raw: DataFrame, table: PartitionedTable, as_of: datetime) -> None:
    """First run: all of bronze, written whole."""
    table.overwrite(silver_rows(stage_orders(raw, as_of), as_of))


def next_silver(raw: DataFrame, table: PartitionedTable, as_of: datetime,
                lookback_days: int = SILVER_LOOKBACK_DAYS, full_refresh: bool = False) -> PendingWrite:
    """Silver after this run, not yet current: all of bronze at first or on a full refresh, else the lookback's orders."""
    if full_refresh or not table.exists(raw.sparkSession):
        return table.prepare_overwrite(silver_rows(stage_orders(raw, as_of), as_of))
    recent = lookback_filter(raw, "data_pedido", as_of, lookback_days)
    return table.prepare_merge(silver_rows(stage_orders(recent, as_of), as_of), ["pedido_id"])


def merge_silver(raw: DataFrame, table: PartitionedTable, as_of: datetime,
                 lookback_days: int = SILVER_LOOKBACK_DAYS) -> list:
    """Incremental run: orders dated inside the lookback, merged on pedido_id."""
    recent = lookback_filter(raw, "data_pedido", as_of, lookback_days)
    return table.merge(silver_rows(stage_orders(recent, as_of), as_of), ["pedido_id"])


def eligible() -> F.Column:
    return F.col("status").isin(schemas.REVENUE_STATUSES)


def gold_checks(gold: DataFrame) -> DataFrame:
    """The gold model's checks, one result row each (run after every gold write)."""
    rules = [
        q.RowRule("not_null_ano_mes", F.col("ano_mes").isNull()),
        q.RowRule("between_receita_bruta", q.between_violation(F.col("receita_bruta"), 0, None)),
        q.RowRule("between_qtd_pedidos", q.between_violation(F.col("qtd_pedidos"), 1, None)),
        q.RowRule("regex_ano_mes", F.col("ano_mes").isNotNull() & ~F.col("ano_mes").rlike(q.MONTH_PATTERN)),
        q.RowRule("revenue_not_negative", F.col("receita_liquida") < 0, severity="warn"),
    ]
    keys = [("unique_combination_grain", "error", q.check_unique_combination(gold, GOLD_GRAIN))]
    return q.suite_results(gold, rules, keys)


@dataclass
class GoldRun:
    table: PartitionedTable
    checks: DataFrame
    watermark: str | None = None


def keep_checks(run: GoldRun, as_of: datetime) -> None:
    """Add the check results of a gold run to the table of results beside gold."""
    run.checks.withColumn("checked_at", ts_lit(as_of)).write.mode("append").parquet(f"{run.table.path}_checks")


def build_gold(silver: DataFrame, table: PartitionedTable, as_of: datetime) -> GoldRun:
    """Full refresh: the whole gold table replaced, then checked."""
    table.overwrite(monthly_revenue(silver, as_of))
    return GoldRun(table, gold_checks(table.read(silver.sparkSession)))


def gold_watermark(spark: SparkSession, table: PartitionedTable, months: int = GOLD_WATERMARK_MONTHS) -> str | None:
    """The first month an incremental run recomputes; None if gold is missing or has no month."""
    return month_watermark(latest_target_month(table.read(spark)), months) if table.exists(spark) else None


def next_gold(silver: DataFrame, table: PartitionedTable, as_of: datetime, watermark: str | None) -> PendingWrite:
    """Gold after this run, not yet written: the months from the watermark on, upserted on the grain.

    Without a watermark it is a full build.
    """
    if watermark is None:
        return table.prepare_overwrite(monthly_revenue(silver, as_of))
    window = month_watermark_filter(silver, "data_pedido", watermark)
    return table.prepare_merge(monthly_revenue(window, as_of), GOLD_GRAIN)


def merge_gold(silver: DataFrame, table: PartitionedTable, as_of: datetime,
               months: int = GOLD_WATERMARK_MONTHS) -> GoldRun:
    """Recompute the months from the watermark on and upsert them on the grain, then check gold."""
    spark = silver.sparkSession
    watermark = gold_watermark(spark, table, months)
    commit_together([next_gold(silver, table, as_of, watermark)])
    return GoldRun(table, gold_checks(table.read(spark)), watermark)


def refresh_gold_window(silver: DataFrame, table: PartitionedTable, as_of: datetime,
                        months: int = GOLD_WATERMARK_MONTHS) -> GoldRun:
    """Replace every gold row of the months from the watermark on.

    Unlike an upsert this leaves no row of a group whose orders all moved away.
    """
    spark = silver.sparkSession
    watermark = gold_watermark(spark, table, months)
    if watermark is None:
        return build_gold(silver, table, as_of)
    rows = monthly_revenue(month_watermark_filter(silver, "data_pedido", watermark), as_of)
    table.replace_partitions(rows, [month for month in table.partitions(spark) if month and month >= watermark])
    return GoldRun(table, gold_checks(table.read(spark)), watermark)


@dataclass
class TwoRuns:
    """Silver and gold after a first run and an incremental second run."""

    silver: PartitionedTable
    gold: PartitionedTable
    first_gold_latest: str | None
    watermark: str | None
    gold_checks: DataFrame


def run_first_then_incremental(spark: SparkSession, data_dir: str, first: datetime = FIRST_RUN,
                               second: datetime = DATA_NOW, with_gold: bool = True) -> TwoRuns:
    """Run 1 over rows loaded before ``first``; run 2 incremental at ``second``."""
    raw = raw_orders(spark, data_dir)
    work = new_work_dir(spark, "orders")
    silver = silver_table(f"{work}/silver/slv_vendas__pedidos")
    gold = gold_table(f"{work}/gold/gld_vendas__receita_mensal")
    build_silver(raw.where(F.col("_loaded_at") < ts_lit(first)), silver, first)
    first_latest = None
    if with_gold:
        build_gold(silver.read(spark), gold, first)
        first_latest = latest_target_month(gold.read(spark))
    merge_silver(raw, silver, second)
    run = None
    if with_gold:
        run = merge_gold(silver.read(spark), gold, second)
    return TwoRuns(silver, gold, first_latest, run.watermark if run else None, run.checks if run else None)


# ---------------------------------------------------------------- jobs

def orders_silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """First silver run over all raw orders; returns the written silver table."""
    table = silver_table(f"{new_work_dir(spark, 'silver')}/slv_vendas__pedidos")
    build_silver(raw_orders(spark, data_dir), table, DATA_NOW)
    return table.read(spark)


def orders_silver_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver after a first run (loads before the first cut) and an incremental run."""
    runs = run_first_then_incremental(spark, data_dir, with_gold=False)
    return runs.silver.read(spark)


def revenue_gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold monthly revenue built from scratch through silver; the full-refresh path."""
    work = new_work_dir(spark, "gold")
    silver = silver_table(f"{work}/silver/slv_vendas__pedidos")
    gold = gold_table(f"{work}/gold/gld_vendas__receita_mensal")
    build_silver(raw_orders(spark, data_dir), silver, DATA_NOW)
    keep_checks(build_gold(silver.read(spark), gold, DATA_NOW), DATA_NOW)
    return gold.read(spark)


def revenue_gold_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold after a first build and an incremental run that absorbs late orders."""
    runs = run_first_then_incremental(spark, data_dir)
    keep_checks(GoldRun(runs.gold, runs.gold_checks), DATA_NOW)
    return runs.gold.read(spark)


def gold_full_window_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold after the back office's order corrections, without stale rows in the recomputed months."""
    work = new_work_dir(spark, "corrections")
    silver = silver_table(f"{work}/silver/slv_vendas__pedidos")
    gold = gold_table(f"{work}/gold/gld_vendas__receita_mensal")
    build_silver(raw_orders(spark, data_dir), silver, DATA_NOW)
    build_gold(silver.read(spark), gold, DATA_NOW)
    corrected = latest_per_key(read_source(spark, data_dir, CORRECTIONS, schemas.RAW_ORDERS), ["pedido_id"], RAW_PICK_BY_LOAD)
    silver.merge(silver_rows(stage_orders(corrected, CORRECTION_RUN), CORRECTION_RUN), ["pedido_id"])
    keep_checks(refresh_gold_window(silver.read(spark), gold, CORRECTION_RUN), CORRECTION_RUN)
    return gold.read(spark)


def monthly_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per month, channel and customer over first-run silver."""
    raw = raw_orders(spark, data_dir)
    return monthly_revenue(silver_rows(stage_orders(raw, DATA_NOW), DATA_NOW), DATA_NOW)


def latest_revenue_month(silver: DataFrame) -> DataFrame:
    """One row: the latest month (ano_mes) with revenue orders, which is gold's latest month."""
    return silver.where(eligible()).agg(F.max(year_month("data_pedido")).alias("ano_mes"))


def stage_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_orders(raw_orders(spark, data_dir), DATA_NOW)


RAW_PICK_BY_DATE = ["data_pedido", "_loaded_at", "valor_total", "status", "vendedor_id", "canal_venda", "cliente_id"]
RAW_PICK_BY_LOAD = ["_loaded_at", "data_pedido", "valor_total", "status", "vendedor_id", "canal_venda", "cliente_id"]
CHUNK_ROWS = 50_000


def parquet_source_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw order files read in place with the declared source schema."""
    use_utc(spark)
    return parquet_source_scan(spark, source_path(data_dir, ORDERS), schemas.RAW_ORDERS)


def layer_view_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish staged orders as the view stg_vendas__pedidos and read it back by name."""
    publish_view(stage_orders_job(spark, data_dir), "stg_vendas__pedidos")
    return spark.table("stg_vendas__pedidos")


def chunked_parquet_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw orders as files of at most 50,000 rows; one row per file written."""
    location = f"{new_work_dir(spark, 'chunked')}/pedidos_vendas"
    write_chunked_parquet(raw_orders(spark, data_dir), location, CHUNK_ROWS)
    return file_row_counts(spark, location, schemas.RAW_ORDERS)


def surrogate_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return surrogate_keys(raw_orders(spark, data_dir)).select("pedido_id", "cliente_id", "pedido_sk", "cliente_sk")


def fill_defaults_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_defaults(raw_orders(spark, data_dir)).select("pedido_id", "_loaded_at", "vendedor_id", "canal_venda")


def lookback_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookback_filter(raw_orders(spark, data_dir), "data_pedido", DATA_NOW, SILVER_LOOKBACK_DAYS)


def month_watermark_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged orders from the watermark month of the first-run gold table on."""
    raw = raw_orders(spark, data_dir)
    first = raw.where(F.col("_loaded_at") < ts_lit(FIRST_RUN))
    gold = monthly_revenue(silver_rows(stage_orders(first, DATA_NOW), DATA_NOW), DATA_NOW)
    watermark = month_watermark(latest_target_month(gold), GOLD_WATERMARK_MONTHS)
    kept = month_watermark_filter(stage_orders(raw, DATA_NOW), "data_pedido", watermark)
    return kept.withColumn("watermark", F.lit(watermark).cast("string"))


def latest_per_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_per_key(raw_orders(spark, data_dir), ["pedido_id"], RAW_PICK_BY_DATE)


def top_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_revenue(revenue_gold_build(spark, data_dir))


def _split_at_first_run(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    raw = raw_orders(spark, data_dir)
    before = F.col("_loaded_at") < ts_lit(FIRST_RUN)
    return raw.where(before), raw.where(~before)


def merge_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders loaded after the cut upserted into those loaded before, on pedido_id."""
    target, source = _split_at_first_run(spark, data_dir)
    target = latest_per_key(target, ["pedido_id"], RAW_PICK_BY_LOAD)
    source = latest_per_key(source, ["pedido_id"], RAW_PICK_BY_LOAD)
    return upsert(target, source, ["pedido_id"])


def append_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a source with different columns into a stored target; the stored table gains them."""
    target, source = _split_at_first_run(spark, data_dir)
    target = latest_per_key(target, ["pedido_id"], RAW_PICK_BY_DATE).drop("vendedor_id", "canal_venda")
    source = latest_per_key(source, ["pedido_id"], RAW_PICK_BY_DATE).drop("status")
    location = f"{new_work_dir(spark, 'schema-merge')}/orders"
    target.write.mode("errorifexists").parquet(f"{location}/v1")
    merged = upsert(spark.read.parquet(f"{location}/v1"), source, ["pedido_id"])
    merged.write.mode("errorifexists").parquet(f"{location}/v2")
    return spark.read.parquet(f"{location}/v2").select(*schemas.RAW_ORDERS.fieldNames())


def approx_monthly_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_per_month(raw_orders(spark, data_dir), "data_pedido", "cliente_id")


def silver_gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month by month, gold net revenue and order count against silver after incremental runs."""
    runs = run_first_then_incremental(spark, data_dir)
    return reconcile(runs.silver.read(spark), runs.gold.read(spark))


def reconcile(silver: DataFrame, gold: DataFrame) -> DataFrame:
    status = F.col("status")
    amount = F.coalesce(F.col("valor_total"), F.lit(0).cast(schemas.MONEY))
    signed = F.when(status.isin("PAGO", "FATURADO"), amount).otherwise(-amount)
    s = (silver.where(eligible()).where(F.col("data_pedido").isNotNull())
         .groupBy(year_month("data_pedido").alias("ano_mes"))
         .agg(F.sum(signed).alias("silver_net"), F.count(F.lit(1)).alias("silver_orders")))
    g = (gold.where(F.col("ano_mes").isNotNull()).groupBy("ano_mes")
         .agg(F.sum(F.coalesce("receita_liquida", F.lit(0).cast(schemas.MONEY))).alias("gold_net"),
              F.sum("qtd_pedidos").alias("gold_orders")))
    both = s.join(g, on="ano_mes", how="full_outer")
    money = "decimal(28,2)"
    s_net = F.coalesce("silver_net", F.lit(0)).cast(money)
    g_net = F.coalesce("gold_net", F.lit(0)).cast(money)
    s_n = F.coalesce("silver_orders", F.lit(0)).cast("bigint")
    g_n = F.coalesce("gold_orders", F.lit(0)).cast("bigint")
    diff = (g_net - s_net).cast(money)
    return both.select("ano_mes", s_net.alias("silver_net"), g_net.alias("gold_net"), diff.alias("diff_net"),
                       s_n.alias("silver_orders"), g_n.alias("gold_orders"),
                       ((diff == 0) & (s_n == g_n)).alias("matches"))


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statements over the raw tables (registered as views under their own
# names) that state what the jobs above return; tests compare the two.

STAGED_ORDERS_SQL = """
SELECT pedido_id, cliente_id, data_pedido, CAST(valor_total AS DECIMAL(18,2)) AS valor_total,
       upper(trim(status, ' ')) AS status, vendedor_id, canal_venda, _loaded_at,
       TIMESTAMPTZ '2026-07-01 06:00:00+00' AS _ingested_at
FROM pedidos_vendas
"""

_SILVER_CTE = f"""
staged AS ({STAGED_ORDERS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pedido_id ORDER BY data_pedido DESC NULLS LAST,
         _loaded_at DESC, valor_total DESC NULLS LAST, status DESC NULLS LAST,
         vendedor_id DESC NULLS LAST, canal_venda DESC NULLS LAST, cliente_id DESC NULLS LAST) AS rn
  FROM staged),
silver AS (
  SELECT md5(pedido_id) AS pedido_sk, pedido_id, md5(cliente_id) AS cliente_sk, data_pedido, valor_total,
         status, coalesce(vendedor_id, 'UNASSIGNED') AS vendedor_id,
         coalesce(canal_venda, 'DESCONHECIDO') AS canal_venda,
         TIMESTAMPTZ '2026-07-01 06:00:00+00' AS _dbt_valid_from, CAST(NULL AS TIMESTAMPTZ) AS _dbt_valid_to
  FROM ranked WHERE rn = 1)
"""

ORDERS_SILVER_BUILD_SQL = f"WITH {_SILVER_CTE} SELECT * FROM silver"

_GOLD_CTE = f"""{_SILVER_CTE},
gold AS (
  SELECT strftime(data_pedido, '%Y-%m') AS ano_mes, canal_venda, cliente_sk,
         CAST(sum(CASE WHEN status IN ('PAGO', 'FATURADO') THEN valor_total ELSE 0 END) AS DECIMAL(18,2)) AS receita_bruta,
         CAST(sum(CASE WHEN status IN ('PAGO', 'FATURADO') THEN valor_total ELSE 0 END)
              - sum(CASE WHEN status = 'CANCELADO' THEN valor_total ELSE 0 END)
              - sum(CASE WHEN status = 'DEVOLVIDO' THEN valor_total ELSE 0 END) AS DECIMAL(18,2)) AS receita_liquida,
         CAST(sum(CASE WHEN status = 'CANCELADO' THEN valor_total ELSE 0 END) AS DECIMAL(18,2)) AS cancelamentos,
         CAST(sum(CASE WHEN status = 'DEVOLVIDO' THEN valor_total ELSE 0 END) AS DECIMAL(18,2)) AS devolucoes,
         CAST(count(*) AS INTEGER) AS qtd_pedidos,
         TIMESTAMPTZ '2026-07-01 06:00:00+00' AS _gold_loaded_at
  FROM silver WHERE status IN ('PAGO', 'FATURADO', 'CANCELADO', 'DEVOLVIDO')
  GROUP BY 1, 2, 3)
"""

MONTHLY_REVENUE_SQL = f"WITH {_GOLD_CTE} SELECT * FROM gold"

TOP_REVENUE_SQL = f"""WITH {_GOLD_CTE}
SELECT CAST(row_number() OVER (ORDER BY receita_liquida DESC NULLS LAST, ano_mes NULLS LAST,
            canal_venda NULLS LAST, cliente_sk NULLS LAST) AS INTEGER) AS rank,
       ano_mes, canal_venda, cliente_sk, receita_bruta, receita_liquida, cancelamentos, devolucoes, qtd_pedidos
FROM gold ORDER BY rank LIMIT 10
"""

LATEST_PER_KEY_SQL = """
SELECT pedido_id, cliente_id, data_pedido, valor_total, status, vendedor_id, canal_venda, _loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY pedido_id ORDER BY data_pedido DESC NULLS LAST,
             _loaded_at DESC, valor_total DESC NULLS LAST, status DESC NULLS LAST, vendedor_id DESC NULLS LAST,
             canal_venda DESC NULLS LAST, cliente_id DESC NULLS LAST) AS rn FROM pedidos_vendas)
WHERE rn = 1
"""

SURROGATE_KEYS_SQL = "SELECT pedido_id, cliente_id, md5(pedido_id) AS pedido_sk, md5(cliente_id) AS cliente_sk FROM pedidos_vendas"

FILL_DEFAULTS_SQL = """
SELECT pedido_id, _loaded_at, coalesce(vendedor_id, 'UNASSIGNED') AS vendedor_id,
       coalesce(canal_venda, 'DESCONHECIDO') AS canal_venda
FROM pedidos_vendas
"""

LOOKBACK_FILTER_SQL = "SELECT * FROM pedidos_vendas WHERE data_pedido >= DATE '2026-06-28'"

_PICK_BY_LOAD = """row_number() OVER (PARTITION BY pedido_id ORDER BY _loaded_at DESC, data_pedido DESC NULLS LAST,
  valor_total DESC NULLS LAST, status DESC NULLS LAST, vendedor_id DESC NULLS LAST, canal_venda DESC NULLS LAST,
  cliente_id DESC NULLS LAST)"""

MERGE_UPSERT_SQL = f"""
WITH t AS (SELECT * EXCLUDE (rn) FROM (SELECT *, {_PICK_BY_LOAD} AS rn FROM pedidos_vendas
           WHERE _loaded_at < TIMESTAMPTZ '2026-06-28 06:00:00+00') WHERE rn = 1),
     s AS (SELECT * EXCLUDE (rn) FROM (SELECT *, {_PICK_BY_LOAD} AS rn FROM pedidos_vendas
           WHERE _loaded_at >= TIMESTAMPTZ '2026-06-28 06:00:00+00') WHERE rn = 1)
SELECT * FROM s
UNION ALL
SELECT * FROM t WHERE pedido_id IS NULL OR pedido_id NOT IN (SELECT pedido_id FROM s WHERE pedido_id IS NOT NULL)
"""
