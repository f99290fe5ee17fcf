"""Landed events change silver orders and the customer history.  All events here are made up for the tests."""

import json
import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tessera import schemas
from tessera.operators.history import VersionColumns, timeline_versions
from tessera.plans import event_feeds, governance
from tessera.plans.orders import silver_table
from tessera.session import DATA_NOW, new_work_dir
from tessera.streaming.events import mask_payload_cpf, rejected_rows, validation
from tessera.streaming.messages import parse_messages

START = datetime(2026, 1, 1, tzinfo=timezone.utc)


def _parsed(spark, topic, events):
    rows = []
    for i, (event_type, minute, payload) in enumerate(events):
        value = {"event_id": f"e{i}", "event_type": event_type, "payload": payload,
                 "event_ts": (START + timedelta(minutes=minute)).isoformat()}
        rows.append((f"{topic}/partition_0/{i:020d}.json", json.dumps({"key": None, "value": value, "offset": i})))
    return parse_messages(spark.createDataFrame(rows, "path string, body string"), DATA_NOW)


def test_order_events_update_add_and_wait(spark):
    table = silver_table(f"{new_work_dir(spark, 'feed')}/orders")
    known = [("k1", "P0000000001", "c", START.date(), None, "PAGO", "v", "LOJA", START, None),
             ("k2", "P0000000002", "c", None, None, "ABERTO", "v", "LOJA", START, None)]
    table.overwrite(spark.createDataFrame(known, schemas.SILVER_ORDERS))
    changes = event_feeds.order_changes(event_feeds.valid_events(_parsed(spark, "pedidos", [
        ("PEDIDO_ATUALIZADO", 5, {"pedido_id": 1, "status_novo": " faturado "}),
        ("PEDIDO_ATUALIZADO", 3, {"pedido_id": 1, "status_novo": "ABERTO"}),
        ("PAGAMENTO_RECEBIDO", 9, {"pedido_id": 2, "status": "PAGO"}),
        ("PEDIDO_CRIADO", 1, {"pedido_id": 3, "cliente_id": 7, "valor_total": 9.5, "status": "ABERTO"}),
        ("PEDIDO_CANCELADO", 2, {"pedido_id": 4, "status_novo": "CANCELADO"}),
        ("PEDIDO_CRIADO", 1, {"pedido_id": 0, "status": "ABERTO"}),
    ]), "pedidos"))
    waiting = event_feeds.feed_orders(changes, table, DATA_NOW)
    assert [r.pedido_id for r in waiting.collect()] == ["P0000000004"]
    rows = {r.pedido_id: r for r in table.read(spark).collect()}
    assert {k: r.status for k, r in rows.items()} == {
        "P0000000001": "FATURADO", "P0000000002": "ABERTO", "P0000000003": "ABERTO"}
    assert rows["P0000000001"].canal_venda == "LOJA" and rows["P0000000003"].vendedor_id == "UNASSIGNED"
    assert float(rows["P0000000003"].valor_total) == 9.5 and rows["P0000000003"].data_pedido == START.date()
    event_feeds.feed_orders(changes, table, DATA_NOW)
    assert {r.pedido_id: r for r in table.read(spark).collect()} == rows
    late = event_feeds.order_changes(event_feeds.valid_events(_parsed(spark, "pedidos", [
        ("PEDIDO_CRIADO", 1, {"pedido_id": 4, "status": "ABERTO"})]), "pedidos"))
    event_feeds.feed_orders(late.unionByName(waiting), table, DATA_NOW)
    assert table.read(spark).where("pedido_id = 'P0000000004'").first().status == "CANCELADO"


def _versions(entries, extracts):
    """The same history, kept by hand: one step per instant."""
    found, steps = [], {at: (ends, value) for at, ends, value in entries}
    open_value = opened = None
    for at in sorted(set(steps) | set(extracts)):
        ends, value = steps.get(at, (True, None))
        if opened is not None and (ends or value != open_value):
            found.append((open_value, opened, at))
            opened = None
        if not ends and opened is None:
            open_value, opened = value, at
    return found + ([(open_value, opened, None)] if opened is not None else [])


def test_timeline_versions_match_a_step_by_step_history(spark):
    draw = random.Random(5)
    extracts = [4, 9, 15]
    rows = [(f"k{k}", at, draw.random() < 0.2, draw.choice(["a", "b", None]))
            for k in range(60) for at in draw.sample(range(20), draw.randint(1, 9))]
    instant = (F.lit(START).cast("timestamp").cast("long") + F.col("at")).cast("timestamp")
    entries = spark.createDataFrame(rows, "k string, at long, ends boolean, v string").withColumn("at", instant)
    got = timeline_versions(entries, "k", ["v"], [START + timedelta(seconds=s) for s in extracts], VersionColumns())
    base = int(START.timestamp())
    got = got.select("k", "v", F.col("valid_from").cast("long") - base, F.col("valid_to").cast("long") - base)
    want = [(k, *version) for k in {r[0] for r in rows}
            for version in _versions([r[1:] for r in rows if r[0] == k], extracts)]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_customer_entries_mask_the_cpf(spark):
    parsed = _parsed(spark, "clientes", [
        ("CLIENTE_CRIADO", 1, {"cliente_id": 5, "nome": "Ana", "cpf": "12345678901"}),
        ("CLIENTE_ATUALIZADO", 1, {"cliente_id": 5, "nome": "Eva", "cpf": None}),
        ("CLIENTE_DESATIVADO", 2, {"cliente_id": 5, "cpf": "12345678901"})])
    rows = event_feeds.customer_entries(event_feeds.valid_events(parsed, "clientes")).orderBy("at").collect()
    assert [(r.cliente_id, r.ends, r.nome, r.cpf) for r in rows] == [
        ("C0000000005", False, "Eva", None), ("C0000000005", True, None, "***.***.***-01")]


def test_rejected_events_carry_their_reasons(spark):
    parsed = _parsed(spark, "pedidos", [("PEDIDO_CRIADO", 1, {"pedido_id": 1}), ("CLIENTE_CRIADO", 1, "text")])
    rows = rejected_rows(validation(parsed)).collect()
    assert [(r.offset, r.reasons) for r in rows] == [(1, ["bad_event_type", "bad_payload"])]


def test_a_jump_after_a_constant_history_is_an_anomaly(spark):
    rows = [(f"2026-0{m}", "LOJA", "qtd", v) for m, v in enumerate([0.1, 0.1, 0.1, 0.1, 7.0], 1)]
    found = governance.flag_anomalies(spark.createDataFrame(rows, "ano_mes string, canal_venda string, metric string, value double"))
    assert [r.ano_mes for r in found.where("is_anomaly").collect()] == ["2026-05"]


def test_product_names_are_not_personal(spark):
    rows = [("t", column, "Ana Maria") for column in ("nome", "payload.nome", "payload.nome_produto")]
    found = governance.classify_columns(spark.createDataFrame(rows, "table_name string, column_name string, value string"))
    assert {r.column_name for r in found.where("is_pii").collect()} == {"nome", "payload.nome"}


def test_cpfs_in_arrays_and_objects_are_masked(spark):
    payloads = [{"cpf": ["12345678901", "98765432100"], "x": [1]}, {"cpf": {"n": ["12345678901"], "t": "a]}"}, "x": [1]},
                {"d": {"cpf": "12345678901"}, "x": [1]}, {"cpf": None, "x": [1]}, {"cpf": [], "x": ["y" * 50_000]}]
    rows = spark.createDataFrame([(json.dumps(p),) for p in payloads], "p string")
    found = [json.loads(r[0]) for r in rows.select(mask_payload_cpf(F.col("p"))).collect()]
    bare = "***.***.***-"
    assert [f.get("cpf", f.get("d")) for f in found] == [bare, bare, {"cpf": bare + "01"}, None, bare]
    assert [f["x"] for f in found] == [p["x"] for p in payloads]
