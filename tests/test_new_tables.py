"""Forecast tables, merged landing files and CPF tokens, against plain re-computations."""

import json
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tessera import schemas
from tessera.operators.staging import stage_orders
from tessera.plans import forecasts, tokenization
from tessera.plans import orders as o
from tessera.plans.events import landing_compaction
from tessera.session import DATA_NOW, new_work_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_churn_features_equal_one_silver_build_per_cutoff(spark, data_root, folder):
    raw = o.raw_orders(spark, f"{data_root}/{folder}")
    cutoffs = [date(2025, 9, 1), date(2026, 2, 1), date(2026, 7, 1)]
    today = DATA_NOW.date()

    def silver(rows):
        return [r for r in o.silver_rows(stage_orders(rows, DATA_NOW), DATA_NOW).collect() if r.cliente_sk and r.data_pedido]

    final, expected = silver(raw), set()
    for cutoff in cutoffs:
        known = [r for r in silver(raw.where(F.col("_loaded_at") < F.lit(cutoff).cast("timestamp"))) if r.data_pedido < cutoff]
        start, end = cutoff - timedelta(90), cutoff + timedelta(90)
        back = {r.cliente_sk for r in final if r.status in ("PAGO", "FATURADO") and cutoff <= r.data_pedido < end}
        for key in {r.cliente_sk for r in known}:
            own = [r for r in known if r.cliente_sk == key]
            bought = [r for r in own if r.status in ("PAGO", "FATURADO")]
            recent = [r for r in bought if r.data_pedido >= start]
            if bought:
                lost = sum(r.status in ("CANCELADO", "DEVOLVIDO") and r.data_pedido >= start for r in own)
                expected.add((cutoff, key, len(bought), (cutoff - max(r.data_pedido for r in bought)).days, len(recent),
                              float(sum(r.valor_total or 0 for r in recent)), lost, key not in back if end <= today else None))
    found = forecasts.churn_table(stage_orders(raw, DATA_NOW), cutoffs, today).withColumn("receita_90d", F.col("receita_90d").cast("double"))
    rows = found.collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected) > 0


def test_churn_rows_are_repeated_per_cutoff_only_after_the_last_shuffle(spark, data_root, capsys):
    orders = o.raw_orders(spark, f"{data_root}/sf0.001")
    forecasts.churn_table(stage_orders(orders, DATA_NOW), forecasts.CHURN_CUTOFFS, DATA_NOW.date()).explain()
    plan = capsys.readouterr().out.splitlines()
    repeated = next(i for i, line in enumerate(plan) if "Generate explode" in line)
    assert not any("Exchange" in line for line in plan[:repeated])


def test_stock_lasts_as_long_as_last_weeks_sales_allow(spark):
    counted = DATA_NOW - timedelta(days=2)
    products = spark.createDataFrame(  # two products share a SKU; one has no count, one no SKU
        [(1, "A", 10, counted), (2, "A", 5, counted), (3, "B", 3, counted), (4, "C", None, None), (5, None, 7, counted)],
        "produto_id long, sku_produto string, estoque int, estoque_em timestamp")
    sales = [("A", 1, 4), ("A", 3, 10), ("A", 7, None), ("A", 8, 50), ("B", 1, 3), ("C", 1, 2), (None, 1, 9), ("A", -1, 1)]
    events = spark.createDataFrame([(sku, DATA_NOW - timedelta(days=ago), n, True, "PEDIDO_CRIADO") for sku, ago, n in sales]
                                   + [("A", DATA_NOW, 99, False, "PEDIDO_CRIADO"), ("A", DATA_NOW, 99, True, "PEDIDO_CANCELADO")],
                                   "sku_produto string, event_time timestamp, quantidade int, is_valid boolean, event_type string")
    rows = {r.produto_id: tuple(r)[3:] for r in forecasts.coverage(products, events, DATA_NOW).collect()}
    assert rows == {1: (14, 5, False, 2.5), 2: (0, 5, False, None), 3: (3, 0, True, 0.0), 4: (2, None, None, None), 5: (0, 7, False, None)}


def test_stream_adds_to_merged_hours(spark, tmp_path):
    start = datetime(2026, 6, 1, tzinfo=timezone.utc)
    # made-up messages
    body = '{"offset": %d, "value": {"event_id": "e%d", "event_ts": "2026-06-01T00:00:00Z"}}'
    rows = [(f"pedidos/partition_0/{i:012d}.json", body % (i, i), start + timedelta(minutes=i)) for i in range(40)]
    spark.createDataFrame(rows, schemas.EVENT_MESSAGES).write.parquet(f"{tmp_path}/event_messages.parquet")
    hour = landing_compaction(spark, str(tmp_path)).collect()
    assert [(r.linhas, r.arquivos) for r in hour] == [(40, 1)] and hour[0].arquivos_antes > 1


def test_tokens_replace_cpfs_everywhere_and_stay_the_same(spark):
    at = datetime(2026, 1, 1, tzinfo=timezone.utc)
    cpfs = ["123.456.789-09", "12345678909", "99", None]  # made-up numbers
    customers = spark.createDataFrame([(f"C{i}", "n", cpf, None, None, at) for i, cpf in enumerate(cpfs)], schemas.RAW_CUSTOMERS)
    bodies = [json.dumps({"value": {"payload": payload}, "offset": 1}) for payload in
              ({"cliente_id": 1, "cpf": "123.456.789-09"}, {"cliente_id": 2, "cpf": "55"}, {"cliente_id": 3}, "text", {"cpf": 12345678909})]
    bodies.append('{"value": {"payload": {"cpf": "123.456.78')
    messages = spark.createDataFrame([(f"clientes/partition_0/{i:012d}.json", body, at) for i, body in enumerate(bodies)], schemas.EVENT_MESSAGES)
    vault = tokenization.vault_table(f"{new_work_dir(spark, 'vault-test')}/cpf")
    runs = []
    for _ in range(2):
        location = new_work_dir(spark, "tokens-test")
        rows = tokenization.tokenize(customers, messages, vault, location).collect()
        runs.append({(r.source_table, r.record_id): (r.token, r.ocorrencias) for r in rows})
        stored = [r.cpf for r in spark.read.parquet(f"{location}/clientes_cadastro.parquet").orderBy("cliente_id").collect()]
        log = [r.body for r in spark.read.parquet(f"{location}/event_messages.parquet").orderBy("path").collect()]
    assert runs[0] == runs[1] and len(rows) == 8
    tokens = [runs[0]["clientes_cadastro", f"C{i}"] for i in range(4)]
    assert tokens[0] == tokens[1] and tokens[0][1] == 3 and tokens[2][1] == 1 and tokens[3] == (None, None)
    assert stored == [token for token, _ in tokens] and len({*stored}) == 3
    assert json.loads(log[0])["value"]["payload"] == {"cliente_id": 1, "cpf": tokens[0][0]}
    assert log[2:4] == bodies[2:4] and not any(part in body for body in log for part in ("123.456", "123456", '"55"'))
