"""Quality jobs: model checks, source and file freshness, the check suite and build health."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schemas
from tessera.operators import quality as q
from tessera.operators.incremental import latest_target_month, month_watermark
from tessera.operators.metrics import GOLD_GRAIN
from tessera.plans import orders as o
from tessera.plans.customers import CUSTOMERS, raw_customers
from tessera.session import DATA_NOW, use_utc
from tessera.sources.files import read_source, source_path, stored_schema

NOT_NULL_ORDER_COLUMNS = ["pedido_id", "cliente_id", "data_pedido", "valor_total", "status"]
AMOUNT_RANGE = (0, 10_000_000)
WARN_HOURS, ERROR_HOURS = 24, 48


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return o.stage_orders_job(spark, data_dir)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_not_null(_staged(spark, data_dir), NOT_NULL_ORDER_COLUMNS, ["pedido_id", "_loaded_at"])


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_unique(_staged(spark, data_dir), "pedido_id")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_accepted_values(_staged(spark, data_dir), "status", schemas.ORDER_STATUSES)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_relationships(_staged(spark, data_dir), "cliente_id", raw_customers(spark, data_dir),
                                 "cliente_id")


def check_between(spark: SparkSession, data_dir: str) -> DataFrame:
    lo, hi = AMOUNT_RANGE
    return q.check_between(_staged(spark, data_dir), "valor_total", ["pedido_id", "_loaded_at"], lo, hi)


def check_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, extra and retyped columns of the stored order source against its declared contract."""
    use_utc(spark)
    actual = stored_schema(spark, source_path(data_dir, o.ORDERS))
    rows = q.contract_violations(actual, schemas.ORDERS_CONTRACT)
    return spark.createDataFrame(rows, q.CONTRACT_RESULT)


def check_no_future_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = o.silver_rows(_staged(spark, data_dir), DATA_NOW)
    return q.check_no_future_dates(silver, "data_pedido", DATA_NOW.date(), ["pedido_id"])


def _gold_build_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return o.monthly_revenue_job(spark, data_dir)


def check_negative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_negative(_gold_build_rows(spark, data_dir), "receita_liquida", GOLD_GRAIN)


def check_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_regex(_gold_build_rows(spark, data_dir), "ano_mes", q.MONTH_PATTERN)


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    gold = o.revenue_gold_incremental(spark, data_dir)
    return q.check_unique_combination(gold, GOLD_GRAIN)


def _first_gold_and_second_silver(spark: SparkSession, data_dir: str):
    runs = o.run_first_then_incremental(spark, data_dir, with_gold=False)
    raw = o.raw_orders(spark, data_dir)
    first = raw.where(F.col("_loaded_at") < F.lit(o.FIRST_RUN))
    from tessera.operators.metrics import monthly_revenue
    from tessera.operators.staging import stage_orders

    gold = monthly_revenue(o.silver_rows(stage_orders(first, o.FIRST_RUN), o.FIRST_RUN), o.FIRST_RUN)
    return gold, runs.silver.read(spark)


def check_gold_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    gold, silver = _first_gold_and_second_silver(spark, data_dir)
    return q.check_recency(silver, gold, o.eligible())


def check_late_data_covered(spark: SparkSession, data_dir: str) -> DataFrame:
    gold, silver = _first_gold_and_second_silver(spark, data_dir)
    watermark = month_watermark(latest_target_month(gold), o.GOLD_WATERMARK_MONTHS)
    return q.check_grains_covered(silver, gold, o.eligible(), watermark, GOLD_GRAIN)


def source_freshness(spark: SparkSession, data_dir: str, as_of: datetime = DATA_NOW) -> DataFrame:
    """Per source table: newest load time, its age in hours and pass / warn / error."""
    return load_freshness(o.raw_orders(spark, data_dir), raw_customers(spark, data_dir), as_of)


def load_freshness(orders: DataFrame, customers: DataFrame, as_of: datetime) -> DataFrame:
    """Age and status of the newest load of raw orders and customers."""
    orders = orders.agg(F.max("_loaded_at").alias("max_loaded_at")) \
        .select(F.lit(o.ORDERS).alias("source"), "max_loaded_at")
    customers = customers.agg(F.max("_extracted_at").alias("max_loaded_at")) \
        .select(F.lit(CUSTOMERS).alias("source"), "max_loaded_at")
    both = orders.unionByName(customers)
    age = q.age_hours(F.col("max_loaded_at"), as_of)
    return both.select("source", "max_loaded_at", age.alias("age_hours"),
                       q.freshness_status(age, WARN_HOURS, ERROR_HOURS, "pass", "warn", "error").alias("status"))


# A bronze source file: exactly one folder below bronze and a '.parquet' name.
BRONZE_FILE = r"^bronze/([^/]+)/[^/]+\.parquet$"


def file_freshness(spark: SparkSession, data_dir: str, as_of: datetime = DATA_NOW) -> DataFrame:
    """Freshness gate over the bronze file inventory, per source and overall ('*')."""
    use_utc(spark)
    return landing_freshness(read_source(spark, data_dir, "landing_files", schemas.LANDING_FILES), as_of)


def landing_freshness(files: DataFrame, as_of: datetime) -> DataFrame:
    """Number, newest file, age and status of each source's files, and of all."""
    counted = files.where(F.col("path").rlike(BRONZE_FILE)).select(
        F.regexp_extract("path", BRONZE_FILE, 1).alias("source"), "modified_at")
    per_source = counted.groupBy("source").agg(F.count(F.lit(1)).alias("files"),
                                               F.max("modified_at").alias("newest"))
    overall = counted.agg(F.count(F.lit(1)).alias("files"), F.max("modified_at").alias("newest")) \
        .select(F.lit("*").alias("source"), "files", "newest")
    rows = per_source.unionByName(overall)
    age = q.age_hours(F.col("newest"), as_of)
    return rows.select("source", F.col("files").cast("bigint"), "newest", age.alias("age_hours"),
                       q.freshness_status(age, WARN_HOURS, ERROR_HOURS, "OK", "WARN", "ERROR").alias("status"))


ORDER_CHECKS = [*(f"not_null_{c}" for c in NOT_NULL_ORDER_COLUMNS), "between_valor_total", "no_future_orders",
                "unique_pedido_id", "accepted_values_status", "relationships_cliente_id"]


def order_suite(staged: DataFrame, customers: DataFrame, today) -> DataFrame:
    """The declared checks of staged orders, one result row each, all with severity error."""
    lo, hi = AMOUNT_RANGE
    rules = [q.RowRule(f"not_null_{c}", F.col(c).isNull()) for c in NOT_NULL_ORDER_COLUMNS]
    rules += [
        q.RowRule("between_valor_total", q.between_violation(F.col("valor_total"), lo, hi)),
        q.RowRule("no_future_orders", F.col("data_pedido") > F.lit(today)),
    ]
    keys = [
        ("unique_pedido_id", "error", q.check_unique(staged, "pedido_id")),
        ("accepted_values_status", "error", q.check_accepted_values(staged, "status", schemas.ORDER_STATUSES)),
    ]
    suite = q.suite_results(staged, rules, keys)
    orphans = q.check_relationships(staged, "cliente_id", customers, "cliente_id")
    rel = orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("failures")).select(
        F.lit("relationships_cliente_id").alias("check_name"), F.lit("error").alias("severity"), "failures",
        F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"))
    return suite.unionByName(rel)


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_suite(_staged(spark, data_dir), raw_customers(spark, data_dir), DATA_NOW.date())


def health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    results = read_source(spark, data_dir, "test_results", schemas.TEST_RESULTS)
    return q.health_summary(results)


def failing_check_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    results = read_source(spark, data_dir, "test_results", schemas.TEST_RESULTS)
    alerts = read_source(spark, data_dir, "alert_rules", schemas.ALERT_RULES)
    return q.failing_results(results, alerts)


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statements over the raw tables that state what the checks return.

_STAGED = o.STAGED_ORDERS_SQL

CHECK_NOT_NULL_SQL = f"WITH staged AS ({_STAGED}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS check_column, pedido_id, _loaded_at FROM staged WHERE {c} IS NULL"
    for c in NOT_NULL_ORDER_COLUMNS)

CHECK_UNIQUE_SQL = """
SELECT pedido_id, count(*) AS n FROM pedidos_vendas WHERE pedido_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

CHECK_ACCEPTED_VALUES_SQL = f"""
WITH staged AS ({_STAGED})
SELECT status, count(*) AS n FROM staged
WHERE status IS NOT NULL AND status NOT IN ('ABERTO', 'PAGO', 'FATURADO', 'CANCELADO', 'DEVOLVIDO')
GROUP BY 1
"""

CHECK_RELATIONSHIPS_SQL = """
SELECT cliente_id, count(*) AS n FROM pedidos_vendas p
WHERE cliente_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM clientes_cadastro c WHERE c.cliente_id = p.cliente_id)
GROUP BY 1
"""

CHECK_BETWEEN_SQL = f"""
WITH staged AS ({_STAGED})
SELECT pedido_id, _loaded_at, valor_total FROM staged WHERE valor_total < 0 OR valor_total > 10000000
"""

CHECK_NO_FUTURE_DATES_SQL = f"""
WITH {o._SILVER_CTE}
SELECT pedido_id, data_pedido, DATE '2026-07-01' AS today FROM silver WHERE data_pedido > DATE '2026-07-01'
"""

CHECK_NEGATIVE_REVENUE_SQL = f"""
WITH {o._GOLD_CTE}
SELECT ano_mes, canal_venda, cliente_sk, receita_liquida FROM gold WHERE receita_liquida < 0
"""

_AGE = "(epoch_us(TIMESTAMPTZ '2026-07-01 06:00:00+00') - epoch_us({t})) / 3600000000.0"

SOURCE_FRESHNESS_SQL = f"""
WITH loads AS (
  SELECT 'pedidos_vendas' AS source, max(_loaded_at) AS max_loaded_at FROM pedidos_vendas
  UNION ALL SELECT 'clientes_cadastro', max(_extracted_at) FROM clientes_cadastro)
SELECT source, max_loaded_at, {_AGE.format(t='max_loaded_at')} AS age_hours,
       CASE WHEN max_loaded_at IS NULL THEN 'error'
            WHEN {_AGE.format(t='max_loaded_at')} > 48 THEN 'error'
            WHEN {_AGE.format(t='max_loaded_at')} > 24 THEN 'warn' ELSE 'pass' END AS status
FROM loads
"""

FILE_FRESHNESS_SQL = f"""
WITH f AS (
  SELECT regexp_extract(path, '^bronze/([^/]+)/[^/]+\\.parquet$', 1) AS source, modified_at
  FROM landing_files WHERE regexp_full_match(path, 'bronze/[^/]+/[^/]+\\.parquet')),
g AS (
  SELECT source, count(*) AS files, max(modified_at) AS newest FROM f GROUP BY 1
  UNION ALL SELECT '*', count(*), max(modified_at) FROM f)
SELECT source, files, newest, {_AGE.format(t='newest')} AS age_hours,
       CASE WHEN newest IS NULL THEN 'ERROR' WHEN {_AGE.format(t='newest')} > 48 THEN 'ERROR'
            WHEN {_AGE.format(t='newest')} > 24 THEN 'WARN' ELSE 'OK' END AS status
FROM g
"""

HEALTH_SUMMARY_SQL = """
SELECT run_id,
       count(*) FILTER (WHERE lower(status) IN ('pass', 'success')) AS pass_count,
       count(*) FILTER (WHERE lower(status) = 'warn') AS warn_count,
       count(*) FILTER (WHERE lower(status) IN ('error', 'fail')) AS error_count,
       count(*) FILTER (WHERE status IS NULL
                        OR lower(status) NOT IN ('pass', 'success', 'warn', 'error', 'fail')) AS skip_count
FROM test_results GROUP BY run_id
"""

FAILING_CHECK_ALERTS_SQL = """
WITH a AS (SELECT test, min(name) AS name FROM alert_rules WHERE test IS NOT NULL GROUP BY test),
r AS (SELECT *, string_split(unique_id, '.')[-1] AS test_name FROM test_results
      WHERE lower(status) IN ('warn', 'error', 'fail'))
SELECT r.run_id, r.seq, r.test_name, upper(r.status) AS status,
       regexp_replace(r.message, '^\\s+|\\s+$', '', 'g') AS message, coalesce(a.name, 'n/a') AS alert_name
FROM r LEFT JOIN a ON a.test = r.test_name
"""
