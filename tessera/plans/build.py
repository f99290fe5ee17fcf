"""The scheduled build of the lakehouse and its health report.

A build stages the sources, checks the staged orders, computes the next state of
silver and gold, checks those, and only then writes them (promotion).  It continues
from the tables that the build before left under the same root.  A failed check or a
model that departs from its declared columns skips everything after it, so a blocked
build leaves silver and gold as they were.  The customer history, the product seed
and the source freshness do not depend on the checks.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera import schemas
from tessera.functions.privacy import CPF_MASK_PREFIX
from tessera.operators import quality as q
from tessera.operators.history import VersionColumns
from tessera.operators.incremental import latest_target_month, month_watermark
from tessera.operators.metrics import GOLD_GRAIN
from tessera.operators.staging import stage_orders
from tessera.plans import checks, customers, products
from tessera.plans import orders as o
from tessera.session import DATA_NOW, new_work_dir, use_utc
from tessera.sources.files import read_source
from tessera.sources.tables import commit_together

RESULTS_SCHEMA = "node_id string, status string, failures bigint, message string"
OUTPUT_CHECKS = ["check_regex", "check_unique_combination", "check_gold_recency", "check_late_data_covered",
                 "check_negative_revenue"]
WARNING_CHECKS = ["check_negative_revenue"]
PROMOTION = "promotion"
# The names under which alert rules know the checks.
ALERT_TESTS = {"no_future_orders": "assert_no_future_orders", "check_gold_recency": "assert_gold_recency",
               "check_late_data_covered": "assert_late_data_covered",
               "check_negative_revenue": "assert_revenue_not_negative"}
REPORT_COLUMNS = ["section", "run_id", "name", "status", "value", "detail"]


@dataclass
class Sources:
    """The raw tables of one build."""

    orders: DataFrame
    customers: DataFrame
    product_seed: DataFrame
    alert_rules: DataFrame
    landing_files: DataFrame | None = None


class BuildFailed(RuntimeError):
    """A build with failed checks; its results and report are stored."""


class _Build:
    """The steps of one build; each returns result rows (node_id, status, failures, message)."""

    def __init__(self, sources: Sources, root: str, as_of: datetime, today: date, full_refresh: bool):
        self.spark = sources.orders.sparkSession
        self.sources, self.root, self.as_of, self.today = sources, root, as_of, today
        self.silver_table, self.gold_table = o.lake_tables(root)
        self.full_refresh = full_refresh

    def _model(self, node: str, make: Callable[[], DataFrame], declared: T.StructType) -> tuple[DataFrame | None, tuple]:
        try:
            rows = make()
            departures = [f"{column} {issue}" for column, issue, *_ in q.contract_violations(rows.schema, declared)]
        except AnalysisException as error:
            rows, departures = None, [str(error).splitlines()[0]]
        return rows, (node, "fail" if departures else "success", None, "; ".join(departures) or None)

    def stage_sources(self) -> list[tuple]:
        self.staged, orders = self._model(
            "stage_orders", lambda: stage_orders(self.sources.orders, self.as_of), schemas.STAGED_ORDERS)
        history = customers.customer_history(
            self.spark, self.sources.customers, f"{self.root}/snapshots/slv_clientes_snapshot",
            VersionColumns.prefixed("dbt_"), masked=True, hard_deletes=True).read(self.spark)
        unmasked = q.check_prefix(history, "cpf", CPF_MASK_PREFIX, ["cliente_id"]).count()
        kept = ("customer_history", "fail" if unmasked else "success", None, f"{unmasked} raw CPFs" if unmasked else None)
        try:
            products.publish_seed(self.sources.product_seed)
            seed = ("product_seed", "success", None, None)
        except ValueError as error:
            seed = ("product_seed", "error", None, str(error))
        return [orders, kept, seed]

    def check_orders(self) -> list[tuple]:
        suite = checks.order_suite(self.staged, self.sources.customers, self.today)
        return [(r.check_name, r.status, r.failures, None) for r in suite.collect()]

    def silver(self) -> list[tuple]:
        def make() -> DataFrame:
            self.next_silver = o.next_silver(self.sources.orders, self.silver_table, self.as_of, full_refresh=self.full_refresh)
            return self.next_silver.preview()
        self.silver_rows, result = self._model("orders_silver", make, schemas.SILVER_ORDERS)
        return [result]

    def gold(self) -> list[tuple]:
        def make() -> DataFrame:
            watermark = None if self.full_refresh else o.gold_watermark(self.spark, self.gold_table)
            self.next_gold = o.next_gold(self.silver_rows, self.gold_table, self.as_of, watermark)
            return self.next_gold.preview()
        self.gold_rows, result = self._model("revenue_gold", make, schemas.GOLD_REVENUE)
        return [result]

    def check_output(self) -> list[tuple]:
        silver, gold = self.silver_rows, self.gold_rows
        watermark = month_watermark(latest_target_month(gold), o.GOLD_WATERMARK_MONTHS)
        found = dict(zip(OUTPUT_CHECKS, [
            q.check_regex(gold, "ano_mes", q.MONTH_PATTERN),
            q.check_unique_combination(gold, GOLD_GRAIN),
            q.check_recency(silver, gold, o.eligible()),
            q.check_grains_covered(silver, gold, o.eligible(), watermark, GOLD_GRAIN),
            q.check_negative(gold, "receita_liquida", GOLD_GRAIN),
        ]))
        counts = {name: rows.count() for name, rows in found.items()}
        return [(name, "pass" if n == 0 else "warn" if name in WARNING_CHECKS else "fail", n, None)
                for name, n in counts.items()]

    def promote(self) -> list[tuple]:
        commit_together([self.next_silver, self.next_gold])
        return [(PROMOTION, "success", None, None)]


@dataclass
class BuildRun:
    """What a build did: one result per node, and its health report."""

    results: DataFrame
    report: DataFrame


def run_build(sources: Sources, root: str, as_of: datetime, today: date | None = None, *,
              full_refresh: bool = False, raise_on_failure: bool = False) -> BuildRun:
    """Build the tables under ``root``, continuing from what they hold.

    With ``full_refresh`` silver and gold are built anew from all orders, and the customer
    history continues.  With ``raise_on_failure`` a failed check raises ``BuildFailed`` once the report is stored.

    ``today`` is the date that no order may lie after, by default that of ``as_of``.  The
    report is also stored, under ``<root>/reports``.
    """
    build = _Build(sources, root, as_of, today or as_of.date(), full_refresh)
    spark = build.spark
    use_utc(spark)
    steps = [
        (["stage_orders", "customer_history", "product_seed"], build.stage_sources),
        (checks.ORDER_CHECKS, build.check_orders),
        (["orders_silver"], build.silver),
        (["revenue_gold"], build.gold),
        (OUTPUT_CHECKS, build.check_output),
        ([PROMOTION], build.promote),
    ]
    rows: list[tuple] = []
    for nodes, step in steps:
        blocking = ("fail", "error") if nodes == [PROMOTION] else ("fail",)
        blockers = [node for node, status, *_ in rows if status in blocking]
        if blockers:
            rows += [(node, "skipped", None, "after " + ", ".join(blockers)) for node in nodes]
        else:
            rows += step()
    run_id = str(uuid.uuid4())
    as_results = [(run_id, seq, f"lakehouse.{ALERT_TESTS.get(node, node)}", status, message)
                  for seq, (node, status, _, message) in enumerate(rows, 1)]
    results = spark.createDataFrame(as_results, "run_id string, seq int, unique_id string, status string, message string")
    sources_age = checks.load_freshness(sources.orders, sources.customers, as_of)
    report = results_report(results, sources.alert_rules).unionByName(_section(
        sources_age, "source", name=F.col("source"), status=F.col("status"), value=F.col("age_hours")))
    if sources.landing_files is not None:
        report = report.unionByName(_landing(checks.landing_freshness(sources.landing_files, as_of)))
    if build.gold_table.exists(spark):
        report = report.unionByName(_latest_month(build.gold_table.read(spark)))
    location = f"{root}/reports/{as_of:%Y%m%dT%H%M%S}-{run_id}"
    report.write.parquet(location)
    failed = [node for node, status, *_ in rows if status in ("fail", "error")]
    if failed and raise_on_failure:
        raise BuildFailed(f"{', '.join(failed)}; see {location}")
    return BuildRun(spark.createDataFrame(rows, RESULTS_SCHEMA), spark.read.parquet(location))


def daily_build(spark: SparkSession, data_dir: str, root: str | None = None, **options: bool) -> DataFrame:
    """Run the scheduled build and return its health report.

    ``root`` holds the tables of earlier builds; without it the build starts anew.  ``options`` are those of ``run_build``.
    """
    use_utc(spark)
    return run_build(read_sources(spark, data_dir), root or new_work_dir(spark, "daily"), DATA_NOW, **options).report


def refresh_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Orders and net revenue of every gold group in two states of gold; a group that one lacks has none there."""
    sides = [rows.select(*GOLD_GRAIN, F.col("qtd_pedidos").cast("int").alias(f"pedidos_{name}"),
                         F.col("receita_liquida").cast("decimal(18,2)").alias(f"receita_{name}"))
             for rows, name in ((before, "antes"), (after, "depois"))]
    # NULL groups with NULL, which a join on the columns would not do
    whole = sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy(*GOLD_GRAIN)
    return whole.agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) if c.startswith("pedidos") else F.max(c).alias(c)
                       for c in ("pedidos_antes", "pedidos_depois", "receita_antes", "receita_depois")])


def read_sources(spark: SparkSession, data_dir: str) -> Sources:
    return Sources(o.raw_orders(spark, data_dir), customers.raw_customers(spark, data_dir),
                   products.seed_dimension(spark, data_dir),
                   read_source(spark, data_dir, "alert_rules", schemas.ALERT_RULES),
                   read_source(spark, data_dir, "landing_files", schemas.LANDING_FILES))


# ---------------------------------------------------------------- health report
# One long table: ``section`` names the part, ``name`` the item, ``value`` its number and ``detail`` text.


def _section(rows: DataFrame, section: str, **columns: F.Column) -> DataFrame:
    types = {"value": "double"}
    return rows.select(F.lit(section).alias("section"), *[
        columns.get(c, F.lit(None)).cast(types.get(c, "string")).alias(c) for c in REPORT_COLUMNS[1:]])


def _latest_month(rows: DataFrame) -> DataFrame:
    return _section(rows.agg(F.max("ano_mes").alias("ano_mes")), "gold", name=F.lit("max_ano_mes"), detail=F.col("ano_mes"))


def _landing(files: DataFrame) -> DataFrame:
    return _section(files, "landing", name=F.col("source"), status=F.col("status"), value=F.col("age_hours"),
                    detail=F.concat(F.col("files").cast("string"), F.lit(" files")))


def results_report(results: DataFrame, alerts: DataFrame) -> DataFrame:
    """The result buckets of each run and its failing checks with their alerts."""
    buckets = F.explode(F.array(*[F.struct(F.lit(b.upper()).alias("name"), F.col(f"{b}_count").alias("value"))
                                  for b in ("pass", "warn", "error", "skip")])).alias("b")
    summary = q.health_summary(results).select("run_id", buckets)
    failing = q.failing_results(results, alerts)
    return _section(summary, "summary", run_id=F.col("run_id"), name=F.col("b.name"), value=F.col("b.value")).unionByName(
        _section(failing, "failing", run_id=F.col("run_id"), name=F.col("test_name"), status=F.col("status"),
                 value=F.col("seq"), detail=F.concat_ws(": ", "alert_name", F.coalesce("message", F.lit("")))))


def health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build health: result buckets per run, failing checks with alerts, latest gold month, file ages."""
    use_utc(spark)
    results = read_source(spark, data_dir, "test_results", schemas.TEST_RESULTS)
    alerts = read_source(spark, data_dir, "alert_rules", schemas.ALERT_RULES)
    silver = o.silver_rows(o.stage_orders_job(spark, data_dir), DATA_NOW)
    files = checks.file_freshness(spark, data_dir)
    return (results_report(results, alerts).unionByName(_latest_month(o.latest_revenue_month(silver)))
            .unionByName(_landing(files)))
