"""Marts and feeds that join several sources, over rows made up for the tests."""

import json
from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from tessera import schemas
from tessera.plans import event_feeds, governance, marts
from tessera.session import DATA_NOW, new_work_dir
from tessera.streaming.dedup import keep_earliest
from tessera.streaming.messages import parse_messages

AT = datetime(2026, 1, 1, 10, tzinfo=timezone.utc)


def _parsed(spark, topic, events):
    """Messages of (event id, type, event minute, payload), one minute apart in the log."""
    rows = []
    for i, (event_id, event_type, minute, payload) in enumerate(events):
        value = {"event_id": event_id, "event_type": event_type, "event_ts": f"2026-01-01T10:{minute:02d}:00Z", "payload": payload}
        rows.append((f"{topic}/partition_0/{i:012d}.json",
                     json.dumps({"value": value, "offset": i, "partition": 0, "timestamp": f"2026-01-01T11:{i:02d}:00"})))
    return parse_messages(spark.createDataFrame(rows, "path string, body string"), DATA_NOW)


def _silver(spark, rows):
    full = [("k", order, customer, day, amount and Decimal(amount), status, "V", channel, AT, None)
            for order, customer, day, amount, status, channel in rows]
    return spark.createDataFrame(full, schemas.SILVER_ORDERS)


def test_customer_mart_counts_revenue_orders_only(spark):
    versions = spark.createDataFrame([("C1", "Old", "***", "o@x", AT, AT), ("C1", "New", "***", "n@x", DATA_NOW, None),
                                      ("C2", "Gone", None, None, AT, DATA_NOW)],
                                     "cliente_id string, nome string, cpf string, email string, dbt_valid_from timestamp, dbt_valid_to timestamp")
    key = spark.range(1).select(F.md5(F.lit("C1"))).first()[0]
    silver = _silver(spark, [("P1", key, date(2026, 1, 2), "9.50", "PAGO", "b"), ("P2", key, date(2026, 1, 1), "2", "CANCELADO", "a"),
                             ("P3", key, date(2026, 2, 1), "70", "ABERTO", "b"), ("P4", key, None, None, "FATURADO", "a"),
                             ("P5", key, date(2026, 1, 3), "1", "PAGO", "b"), ("P6", "x", date(2026, 1, 3), "1", None, "b"),
                             ("P7", None, date(2026, 1, 3), "1", "PAGO", "b")])
    rows = {r.cliente_id: tuple(r)[2:] for r in marts.customer_mart(versions, silver).collect()}
    assert rows == {"C1": ("New", "***", "n@x", True, 4, Decimal("8.50"), date(2026, 1, 1), date(2026, 1, 3), "a"),
                    "C2": ("Gone", None, None, False, 0, Decimal("0.00"), None, None, None),
                    None: (None, None, None, None, 0, Decimal("0.00"), None, None, None)}


def test_payments_count_once_and_show_unknown_orders(spark):
    parsed = _parsed(spark, "pedidos", [
        ("a", "PAGAMENTO_RECEBIDO", 1, {"pedido_id": 1, "valor": 4.005, "status": "FALHOU"}),
        ("a", "PAGAMENTO_RECEBIDO", 1, {"pedido_id": 1, "valor": 4.005}),
        ("b", "PAGAMENTO_FALHOU", 1, {"pedido_id": 1, "valor": 9}), ("c", "PAGAMENTO_RECEBIDO", 1, {"pedido_id": 2}),
        ("d", "PAGAMENTO_RECEBIDO", 1, {"pedido_id": 0, "valor": 1}), ("e", "PEDIDO_CRIADO", 1, {"pedido_id": 3})])
    silver = _silver(spark, [("P0000000001", "c", None, "10", "PAGO", "a"), ("P0000000009", "c", None, None, "ABERTO", "a")])
    rows = {r.pedido_id[-1]: tuple(r)[1:] for r in marts.reconcile_payments(silver, keep_earliest(marts.order_events(parsed))).collect()}
    zero = Decimal("0.00")
    assert rows == {"1": (True, "PAGO", Decimal("10.00"), 1, 1, Decimal("4.01"), Decimal("-5.99")),
                    "2": (False, None, None, 1, 0, zero, None), "9": (True, "ABERTO", None, 0, 0, zero, None)}


def test_hourly_sales_by_category(spark):
    products = spark.createDataFrame([(2, "S1", None, "late", None, None), (1, "S1", None, "first", None, None)], schemas.RAW_PRODUCTS)
    parsed = _parsed(spark, "pedidos", [
        ("a", "PEDIDO_CRIADO", 5, {"sku_produto": "S1", "quantidade": 2, "valor_total": 1.5}),
        ("a", "PEDIDO_CRIADO", 5, {"sku_produto": "S1", "quantidade": 2, "valor_total": 1.5}),
        ("b", "PEDIDO_CRIADO", 9, {"sku_produto": "S1"}), ("c", "PEDIDO_CRIADO", 9, {"sku_produto": "s1", "quantidade": 1}),
        ("d", "PEDIDO_CANCELADO", 9, {"sku_produto": "S1"})])
    rows = marts.hourly_sales(keep_earliest(marts.order_events(parsed)), products).collect()
    assert {tuple(r) for r in rows} == {(AT.date(), "10", "first", 2, 2, Decimal("1.50")), (AT.date(), "10", None, 1, 1, Decimal("0.00"))}


def test_products_follow_their_latest_events(spark):
    register = spark.createDataFrame([(1, "S1", "stored", "c", "f", 1.0), (2, "S2", "kept", "c", "f", 2.0)], schemas.RAW_PRODUCTS)
    events = event_feeds.valid_events(_parsed(spark, "produtos", [
        ("a", "ESTOQUE_ATUALIZADO", 8, {"produto_id": 1, "nome_produto": "newest", "quantidade_nova": 5}),
        ("b", "PRODUTO_DESATIVADO", 7, {"produto_id": 1, "nome_produto": "older"}),
        ("c", "PRODUTO_CRIADO", 3, {"produto_id": 1}), ("d", "PRODUTO_CRIADO", 4, {"produto_id": 3, "preco_unitario": 3.5})]), "produtos")
    rows = {r.produto_id: r for r in event_feeds.current_products(register, events).collect()}
    assert [(r.nome_produto, r.preco_unitario, r.ativo, r.estoque) for _, r in sorted(rows.items())] == [
        ("newest", None, False, 5), ("kept", 2.0, True, None), (None, 3.5, True, None)]
    assert rows[2].atualizado_em is None


def test_subject_export_holds_all_and_only_own_records(spark):
    folder = new_work_dir(spark, "subject")
    order = ("P0000000001", "C0000000007", None, 1.0, "PAGO", None, None, AT)
    other = ("P0000000002", "C0000000008", None, 1.0, "PAGO", None, None, AT)
    spark.createDataFrame([order, order, other], schemas.RAW_ORDERS).write.parquet(f"{folder}/pedidos_vendas.parquet")
    spark.createDataFrame([other], schemas.RAW_ORDERS).write.parquet(f"{folder}/pedidos_correcoes.parquet")
    people = [("C0000000007", "Ana", "12345678901", None, None, AT), ("C0000000008", "Eva", None, None, None, AT)]
    spark.createDataFrame(people, schemas.RAW_CUSTOMERS).write.parquet(f"{folder}/clientes_cadastro.parquet")
    payloads = [{"cliente_id": 7}, {"pedido_id": 1}, {"pedido_id": 1, "cliente_id": 8}, {"pedido_id": 2}]
    messages = [(f"pedidos/partition_0/{i}.json", json.dumps({"key": "C0000000007", "value": {"payload": p}}), AT)
                for i, p in enumerate(payloads)]
    spark.createDataFrame(messages, schemas.EVENT_MESSAGES).write.parquet(f"{folder}/event_messages.parquet")
    rows = governance.subject_access_export(spark, folder).collect()
    assert sorted(r.record_id for r in rows) == ["C0000000007", "P0000000001", "pedidos/partition_0/0.json", "pedidos/partition_0/1.json"]
    person = next(json.loads(r.data) for r in rows if r.source_table == "clientes_cadastro")
    assert (person["cpf"], person["email"]) == ("12345678901", None) and {r.stored_at.astimezone(timezone.utc) for r in rows} == {AT}
