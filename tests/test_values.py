"""Values that checks, windows, files and the message log give on small rows made up for the tests."""

import io
import json
import re
from contextlib import redirect_stdout
from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera import schemas
from tessera.functions import features
from tessera.operators import quality as q
from tessera.operators.incremental import month_watermark, month_watermark_filter
from tessera.operators.metrics import GOLD_GRAIN
from tessera.plans import orders as o
from tessera.session import new_work_dir
from tessera.sources.files import file_row_counts, write_chunked_parquet
from tessera.sources.tables import register_external
from tessera.streaming import events
from tessera.streaming.messages import message_rows, parse_messages

NOW = datetime(2026, 3, 10, 6, tzinfo=timezone.utc)
GRAINS = "ano_mes string, canal_venda string, cliente_sk string"


def _silver(spark, *rows):
    """Silver orders from (number, date, amount, status, customer)."""
    return spark.createDataFrame([(f"k{n}", f"P{n}", customer, day, Decimal(amount), status, "V", "LOJA", NOW, None)
                                  for n, day, amount, status, customer in rows], schemas.SILVER_ORDERS)


def test_recency_and_late_grains_look_at_eligible_orders(spark):
    silver = _silver(spark, (1, date(2026, 2, 1), 5, "PAGO", "a"), (2, date(2026, 3, 1), 5, "ABERTO", "b"))
    february, january = (spark.createDataFrame([(m, "LOJA", "a")], GRAINS) for m in ("2026-02", "2026-01"))
    assert q.check_recency(silver, february, o.eligible()).count() == 0  # the order of March is still open
    assert [tuple(r) for r in q.check_recency(silver, january, o.eligible()).collect()] == [("2026-02", "2026-01")]
    assert q.check_recency(silver, january.limit(0), o.eligible()).count() == 0
    missing = q.check_grains_covered(silver, january, o.eligible(), "2026-01", GOLD_GRAIN)
    assert [tuple(r) for r in missing.collect()] == [("2026-02", "LOJA", "a")]
    for gold, watermark in ((february, "2026-01"), (january, "2026-03"), (january, None)):
        assert q.check_grains_covered(silver, gold, o.eligible(), watermark, GOLD_GRAIN).count() == 0


def test_row_checks_report_what_breaks_them(spark):
    rows = spark.createDataFrame([("2026-01", None, "a"), ("2026-01", None, "a"), ("2026-1", "x", "a"), ("2026-011", "x", "b"), (None, "x", "b")], GRAINS)
    assert [tuple(r) for r in q.check_unique_combination(rows, GOLD_GRAIN).collect()] == [("2026-01", None, "a", 2)]
    assert {tuple(r) for r in q.check_regex(rows, "ano_mes", q.MONTH_PATTERN).collect()} == {("2026-1", 1), ("2026-011", 1)}
    people = spark.createDataFrame([("1", "***.***.***-01"), ("2", "12345678901"), ("3", None), ("4", "")], "id string, cpf string")
    assert {r.id for r in q.check_prefix(people, "cpf", "***.***.***-", ["id"]).collect()} == {"2", "4"}
    actual, declared = (T.StructType.fromDDL(ddl) for ddl in ("a int, b double, d int", "a int, b decimal(18,2), c string"))
    assert sorted(q.contract_violations(actual, declared)) == sorted(
        [("b", "retyped", "decimal(18,2)", "double"), ("c", "missing", "string", None), ("d", "extra", None, "int")], key=str)


def test_gold_recomputes_only_the_months_of_its_window(spark):
    assert month_watermark("2026-02", 3) == "2025-11"
    days = spark.createDataFrame([(date(2025, 10, 31),), (date(2025, 11, 1),), (None,)], "d date")
    assert [r.d for r in month_watermark_filter(days, "d", "2025-11").collect()] == [date(2025, 11, 1)]
    assert month_watermark_filter(days, "d", None).count() == 2
    gold = o.gold_table(f"{new_work_dir(spark, 'gold')}/g")
    first = [(1, date(2025, 8, 1), 5, "PAGO", "a"), (2, date(2026, 2, 1), 5, "PAGO", "a")]
    o.build_gold(_silver(spark, *first), gold, NOW)
    later = [(1, date(2025, 8, 1), 50, "PAGO", "a"), (2, date(2026, 2, 1), 7, "CANCELADO", "a"), (3, date(2026, 2, 2), 9, "PAGO", "a")]
    run = o.merge_gold(_silver(spark, *later), gold, NOW)
    found = {r.ano_mes: (float(r.receita_bruta), float(r.cancelamentos), r.qtd_pedidos) for r in gold.read(spark).collect()}
    assert run.watermark == "2025-11" and found == {"2025-08": (5.0, 0.0, 1), "2026-02": (9.0, 7.0, 2)}


def _message(place, value, **more):
    return (f"pedidos/partition_1/{place:012d}.json", json.dumps({"key": "C1", "value": value, **more}), NOW)


def test_messages_are_parsed_once_with_their_defaults(spark):
    event = {"event_id": "e1", "event_type": "PEDIDO_CRIADO", "event_ts": "2026-03-09T23:30:00-03:00", "payload": {"pedido_id": 7}, "source": "loja"}
    records = [_message(5, event, partition=1, offset=5, timestamp="2026-03-10T02:31:00", headers={"h": "1"}), _message(6, {"event_type": "X", "payload": [1]}),
               ("pedidos/partition_1/000000000007.json", '{"key": "C1", "val', NOW), ("pedidos/partition_1/000000000008.json", '"text"', NOW)]
    parsed = parse_messages(spark.createDataFrame(records, schemas.EVENT_MESSAGES), NOW)
    rows = {r.path[-6]: r for r in message_rows(parsed).collect()}
    assert set(rows) == {"5", "6"}
    assert (rows["5"].event_id, rows["5"].partition, rows["5"].offset, rows["5"].headers) == ("e1", 1, 5, {"h": "1"})
    assert (rows["6"].event_id, rows["6"].partition, rows["6"].offset, rows["6"].headers) == (None, 0, -1, {})
    landed = events.landed_rows(parsed).collect()
    assert [(r._event_id, r._source, str(r.event_date), r.event_hour) for r in landed] == [("C1", "loja", "2026-03-10", "02")]
    checked = events.validation(parsed)
    assert {r.path[-6]: r.reasons for r in checked.collect()} == {"5": [], "6": ["bad_event_ts", "bad_event_type", "bad_payload", "missing_event_id"]}
    plan = io.StringIO()
    fields = spark.conf.get("spark.sql.debug.maxToStringFields")
    spark.conf.set("spark.sql.debug.maxToStringFields", 10_000)  # else the plan leaves expressions out
    with redirect_stdout(plan):
        events.rejected_rows(checked).explain()
    spark.conf.set("spark.sql.debug.maxToStringFields", fields)
    assert len(re.findall("(?i)parse_?json", plan.getvalue())) == 1


def test_files_hold_at_most_the_given_rows(spark):
    root = new_work_dir(spark, "files")
    write_chunked_parquet(spark.range(25).coalesce(1), f"{root}/chunks", 10)
    assert sorted(r.row_count for r in file_row_counts(spark, f"{root}/chunks", T.StructType.fromDDL("id bigint")).collect()) == [5, 10, 10]
    table = register_external(spark, "chunks_in_place", f"{root}/chunks", T.StructType.fromDDL("id bigint, other string"))
    assert table.agg(F.sum("id"), F.count("other")).first()[:] == (300, 0)


def test_sql_functions_agree_with_the_column_rules(spark):
    features.register_sql_functions(spark)
    rows = spark.createDataFrame(
        [(p, text, n) for p in (None, 0.0, 49.99, 50.0, 199.99, 200.0, 499.99, 500.0, 123.45675)
         for n, text in enumerate((None, "", " SKU-0012 ", "SKU-12", "99999999999", "Caf\u00e9 5", "sku-12\n"))], "p double, s string, n int")
    both = {
        "PRICE_BUCKET(p)": features.fn_price_bucket("p"), "NORMALIZE_PRICE(p, 10D, 300D)": features.fn_normalize_price("p", F.lit(10.0), F.lit(300.0)),
        "CATEGORY_FLAG(s, 'sku-12')": features.fn_category_flag("s", "sku-12"), "SKU_NUMERIC_SUFFIX(s)": features.sku_suffix("s"),
        "NAME_COMPLEXITY(s)": features.fn_name_complexity("s")}
    for call, rule in both.items():
        assert rows.where(~F.expr(call).eqNullSafe(rule)).count() == 0, call
    found = rows.where("p = 50").orderBy("n").selectExpr("PRICE_BUCKET(p)", "SKU_NUMERIC_SUFFIX(s)", "CATEGORY_FLAG(s, 'sku-12')").collect()
    assert [tuple(r)[1:] for r in found] == [(None, 0), (None, 0), (None, 0), (12, 1), (None, 0), (5, 0), (None, 1)] and found[0][0] == "MEDIUM"
