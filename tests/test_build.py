"""Scheduled builds over small tables made up for the tests."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from tessera import schemas
from tessera.operators.history import VersionColumns
from tessera.plans import build, customers
from tessera.plans import orders as o
from tessera.session import new_work_dir

DAY1, DAY2, DAY3 = (datetime(2026, 3, d, 6, tzinfo=timezone.utc) for d in (10, 11, 12))


def _order(number, day, amount, status="PAGO", customer="C1", loaded=DAY1):
    return (f"P{number}", customer, day and date(2026, 3, day), amount, status, "V1", "LOJA", loaded)


def _sources(spark, orders, seed=((1, "a", "x", "y", 1.0),)):
    people = [("C1", "Ana", "12345678901", "a@x", None, DAY1), ("C2", "Eva", None, None, None, DAY1)]
    alerts = [("negative", "assert_revenue_not_negative", "warn", None, None, None, None, None)]
    return build.Sources(spark.createDataFrame(orders, schemas.RAW_ORDERS), spark.createDataFrame(people, schemas.RAW_CUSTOMERS),
                         spark.createDataFrame(list(seed), schemas.PRODUCT_SEED), spark.createDataFrame(alerts, schemas.ALERT_RULES))


def _status(run):
    return {r.node_id: r.status for r in run.results.collect()}


def _tables(spark, root):
    return [sorted(map(str, t.read(spark).collect())) if t.exists(spark) else None for t in o.lake_tables(root)]


def test_builds_continue_warn_and_block(spark):
    root = new_work_dir(spark, "builds")
    first = build.run_build(_sources(spark, [_order(1, 1, 5.0), _order(2, 9, 7.0)]), root, DAY1)
    assert set(_status(first).values()) == {"success", "pass"} and len(_status(first)) == 21
    # the first order is outside the lookback and no longer among the sources, yet stays
    second = build.run_build(_sources(spark, [_order(2, 10, 8.0, "DEVOLVIDO"), _order(3, 10, 1.0, customer="C2")]), root, DAY2)
    states = _status(second)
    assert states["check_negative_revenue"] == "warn" and states["promotion"] == "success"
    silver = {r.pedido_id: r for r in o.lake_tables(root)[0].read(spark).collect()}
    assert {k: float(r.valor_total) for k, r in silver.items()} == {"P1": 5.0, "P2": 8.0, "P3": 1.0}
    failing = second.report.where("section = 'failing'").collect()
    assert [(r.name, r.status, r.detail.split(":")[0]) for r in failing] == [("assert_revenue_not_negative", "WARN", "negative")]
    before = _tables(spark, root)
    third = build.run_build(_sources(spark, [_order(4, 11, -1.0)]), root, DAY3)
    states = _status(third)
    assert states["between_valor_total"] == "fail" and states["not_null_status"] == "pass"
    assert {states[n] for n in ["orders_silver", "revenue_gold", *build.OUTPUT_CHECKS, build.PROMOTION]} == {"skipped"}
    assert third.report.where("section = 'source'").count() == 2
    assert _tables(spark, root) == before


def test_a_bad_seed_stops_promotion_only(spark):
    root = new_work_dir(spark, "builds")
    states = _status(build.run_build(_sources(spark, [_order(1, 1, 5.0)], seed=[(1, None, "x", "y", 1.0)]), root, DAY1))
    assert (states["product_seed"], states["check_regex"], states["promotion"]) == ("error", "pass", "skipped")
    assert _tables(spark, root) == [None, None]


def test_a_model_without_its_columns_fails(spark):
    sources = _sources(spark, [_order(1, 1, 5.0)])
    sources.orders = sources.orders.drop("canal_venda")
    states = _status(build.run_build(sources, new_work_dir(spark, "builds"), DAY1))
    assert states["stage_orders"] == "fail" and states["not_null_status"] == states["promotion"] == "skipped"


def test_window_refresh_leaves_no_stale_group(spark):
    root = new_work_dir(spark, "window")
    silver, gold = o.silver_table(f"{root}/s"), o.gold_table(f"{root}/g")
    o.build_silver(_sources(spark, [_order(1, 1, 5.0), _order(2, 2, 7.0, customer="C2"), _order(3, None, 1.0)]).orders, silver, DAY1)
    o.build_gold(silver.read(spark), gold, DAY1)
    moved = o.silver_rows(o.stage_orders(_sources(spark, [_order(2, 2, 7.0)]).orders, DAY2), DAY2)
    silver.merge(moved, ["pedido_id"])
    for _ in range(2):
        o.refresh_gold_window(silver.read(spark), gold, DAY2)
        rows = gold.read(spark).select("ano_mes", F.col("receita_bruta").cast("double")).collect()
        assert sorted(map(tuple, rows), key=str) == [("2026-03", 12.0), (None, 1.0)]


def test_a_full_refresh_takes_up_late_orders_and_failures_can_raise(spark):
    root = new_work_dir(spark, "builds")
    first = [_order(1, 1, 5.0)]
    late = [*first, _order(2, 2, 7.0, loaded=DAY2), _order(3, 11, 1.0, loaded=DAY2)]  # the second is dated before the lookback
    sources = _sources(spark, first)
    sources.landing_files = spark.createDataFrame([("bronze/pedidos/a.parquet", 9, DAY1)], schemas.LANDING_FILES)
    run = build.run_build(sources, root, DAY1)
    assert {(r.name, r.status, r.value) for r in run.report.where("section = 'landing'").collect()} == {("pedidos", "OK", 0.0), ("*", "OK", 0.0)}
    sources.orders = _sources(spark, late).orders
    build.run_build(sources, root, DAY3)
    silver, gold = o.lake_tables(root)
    assert {r.pedido_id for r in silver.read(spark).collect()} == {"P1", "P3"}
    before = gold.read(spark)
    build.run_build(sources, root, DAY3, full_refresh=True, raise_on_failure=True)
    assert {r.pedido_id for r in silver.read(spark).collect()} == {"P1", "P2", "P3"}
    changes = build.refresh_changes(before, gold.read(spark)).collect()
    assert [(r.ano_mes, r.pedidos_antes, r.pedidos_depois, float(r.receita_antes), float(r.receita_depois)) for r in changes] == \
        [("2026-03", 2, 3, 6.0, 13.0)]
    # no extract is newer, so the refresh leaves the customer history as it was
    kept = customers.customer_history(spark, sources.customers.limit(0), f"{root}/snapshots/slv_clientes_snapshot", VersionColumns.prefixed("dbt_"),
                                      masked=True, hard_deletes=True).read(spark)
    assert sorted((r.cliente_id, r.dbt_valid_to) for r in kept.collect()) == [("C1", None), ("C2", None)]
    after = _tables(spark, root)
    sources.orders = _sources(spark, [_order(4, 11, -1.0)]).orders
    with pytest.raises(build.BuildFailed, match="between_valor_total"):
        build.run_build(sources, root, DAY3, full_refresh=True, raise_on_failure=True)
    assert _tables(spark, root) == after
    # four builds left a report each, the failed one included
    assert spark.read.parquet(f"{root}/reports/*").where("name = 'ERROR'").count() == 4


def test_refresh_changes_match_missing_groups(spark):
    schema = "ano_mes string, canal_venda string, cliente_sk string, qtd_pedidos bigint, receita_liquida decimal(18,2)"
    before = spark.createDataFrame([("2026-01", None, "a", 1, None), ("2026-01", "x", "b", 2, None)], schema)
    after = spark.createDataFrame([("2026-01", None, "a", 3, None), (None, "x", "b", 4, None)], schema)
    found = {tuple(r)[:5] for r in build.refresh_changes(before, after).collect()}
    assert found == {("2026-01", None, "a", 1, 3), ("2026-01", "x", "b", 2, 0), (None, "x", "b", 0, 4)}
