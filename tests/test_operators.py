"""Merges, history, ordering, entity resolution and log operations against brute-force versions."""

import tempfile
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import functions as F

from tessera import schemas
from tessera.operators.dedup import latest_per_key
from tessera.operators import entity
from tessera.operators.entity import resolve_entities
from tessera.operators.groups import with_group_values
from tessera.operators.history import HistoryTable, VersionColumns, snapshot_run
from tessera.operators.merge import upsert
from tessera.plans.orders import silver_table

UTC = timezone.utc


def test_latest_per_key_handles_null_keys_and_ties(spark):
    rows = [("a", 1, "x"), ("a", 3, "y"), ("a", 3, "z"), (None, 2, "p"), (None, 5, None), ("b", None, "q")]
    df = spark.createDataFrame(rows, "k string, v int, w string")
    got = sorted(latest_per_key(df, ["k"], ["v", "w"]).collect(), key=lambda r: (r.k is None, r.k or ""))
    assert [(r.k, r.v, r.w) for r in got] == [("a", 3, "z"), ("b", None, "q"), (None, 5, None)]


def test_upsert_replaces_inserts_and_is_idempotent(spark):
    target = spark.createDataFrame([("1", "old"), ("2", "keep"), (None, "t-null")], "id string, v string")
    source = spark.createDataFrame([("1", "new"), ("3", "ins"), (None, "s-null")], "id string, v string")
    once = upsert(target, source, ["id"])
    twice = upsert(once, source, ["id"])
    want = sorted([("1", "new"), ("2", "keep"), ("3", "ins"), (None, "t-null"), (None, "s-null")], key=str)
    assert sorted(map(tuple, once.collect()), key=str) == want
    assert sorted(map(tuple, twice.collect()), key=str) == want


def test_upsert_with_new_and_missing_columns(spark):
    target = spark.createDataFrame([("1", "s1", "a"), ("2", "s2", "b")], "id string, status string, c string")
    source = spark.createDataFrame([("1", "a2", "v1"), ("3", "c3", "v3")], "id string, c string, seller string")
    out = {r.id: r.asDict() for r in upsert(target, source, ["id"]).collect()}
    assert out["1"] == {"id": "1", "status": "s1", "c": "a2", "seller": "v1"}
    assert out["2"] == {"id": "2", "status": "s2", "c": "b", "seller": None}
    assert out["3"] == {"id": "3", "status": None, "c": "c3", "seller": "v3"}


def _silver_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.SILVER_ORDERS)


def d(text):
    return datetime.strptime(text, "%Y-%m-%d").date()


def test_partitioned_merge_moves_rows_between_months(spark):
    ts = datetime(2026, 7, 1, 6, tzinfo=UTC)
    base = [("k1", "P1", "c", d("2026-05-31"), None, "PAGO", "V", "LOJA", ts, None),
            ("k2", "P2", "c", d("2026-06-02"), None, "PAGO", "V", "LOJA", ts, None)]
    table = silver_table(tempfile.mkdtemp(dir="/tmp") + "/silver")
    table.overwrite(_silver_rows(spark, base))
    moved = [("k1", "P1", "c", d("2026-06-01"), None, "CANCELADO", "V", "LOJA", ts, None)]
    touched = table.merge(_silver_rows(spark, moved), ["pedido_id"])
    assert set(touched) == {"2026-05-31", "2026-06-01"}
    rows = {r.pedido_id: r for r in table.read(spark).collect()}
    assert len(rows) == 2 and rows["P1"].status == "CANCELADO" and str(rows["P1"].data_pedido) == "2026-06-01"
    table.merge(_silver_rows(spark, moved), ["pedido_id"])
    assert table.read(spark).count() == 2


def _history(spark, path, hard):
    types = {"nome": schemas.S, "cpf": schemas.S, "email": schemas.S, "data_cadastro": schemas.D}
    return HistoryTable(path, "cliente_id", ["nome", "cpf", "email", "data_cadastro"], types, VersionColumns())


def test_history_changes_deletes_returns_and_reruns(spark):
    # made-up customers for the test
    schema = "cliente_id string, nome string, cpf string, email string, data_cadastro date"
    day = datetime(2026, 6, 1).date()
    runs = [
        [("A", "Ana", "1", "a@x", day), ("B", "Bia", "2", "b@x", day), ("B", "Bia", "2", "b@x", day)],
        [("A", "Ana", "1", "a2@x", day), ("C", "Caio", None, None, day)],
        [("A", "Ana", "1", "a2@x", day), ("B", "Bia", "2", "b@x", day), ("C", "Caio", None, None, day)],
    ]
    times = [datetime(2026, 6, d, 6, tzinfo=UTC) for d in (1, 2, 3)]
    for hard in (False, True):
        h = _history(spark, tempfile.mkdtemp(dir="/tmp") + "/h", hard)
        for rows, t in zip(runs, times):
            snapshot_run(h, spark.createDataFrame(rows, schema), ["nome", "cpf", "email"], t, hard)
        before = sorted(map(tuple, h.read(spark).collect()), key=str)
        snapshot_run(h, spark.createDataFrame(runs[-1], schema), ["nome", "cpf", "email"], times[-1], hard)
        assert sorted(map(tuple, h.read(spark).collect()), key=str) == before
        pdf = h.read(spark).toPandas()
        assert (pdf[pdf.valid_to.isna()].groupby("cliente_id").size() <= 1).all()
        versions = pdf.groupby("cliente_id").size().to_dict()
        assert versions["A"] == 2 and versions["C"] == 1
        assert versions["B"] == (2 if hard else 1)
        if hard:
            b = pdf[pdf.cliente_id == "B"].sort_values("valid_from")
            assert b.valid_to.iloc[0] == pd.Timestamp(times[1]).tz_localize(None)
            assert pd.isna(b.valid_to.iloc[1])


def test_entity_resolution_matches_union_find(spark):
    # made-up identifiers for the test
    links = [("c1", "e:a"), ("c2", "e:a"), ("c2", "c:1"), ("c3", "c:1"), ("c4", "e:b"), ("c5", None),
             ("c6", "e:c"), ("c7", "e:c"), ("c7", "c:2"), ("c8", "c:2"), ("c9", "e:c")]
    df = spark.createDataFrame(links, "cliente_id string, link string")
    got = {r.cliente_id: (r.entity_id, r.entity_size) for r in resolve_entities(df, "cliente_id", "link").collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    by_link = {}
    for n, lk in links:
        find(n)
        if lk:
            by_link.setdefault(lk, []).append(n)
    for members in by_link.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    comps = {}
    for n in parent:
        comps.setdefault(find(n), []).append(n)
    for members in comps.values():
        for m in members:
            assert got[m] == (min(members), len(members))


def test_group_values_reach_every_row_of_large_and_small_groups(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 3 > 0, F.lit(0)).otherwise(F.col("id")).alias("k"), "id")
    rows = rows.union(rows.limit(50)).union(spark.createDataFrame([(None, 1)], "k long, id long"))
    found = with_group_values(rows, "k", least=F.min("id"), n=F.count("*"))
    want = {}
    for k, i in rows.where("k is not null").collect():
        want.setdefault(k, []).append(i)
    assert sorted(map(tuple, found.collect())) == sorted((k, i, min(ids), len(ids)) for k, ids in want.items() for i in ids)


def test_component_search_stops_when_all_links_are_stars(spark, monkeypatch):
    cut, rounds = entity.cut_lineage, []
    monkeypatch.setattr(entity, "cut_lineage", lambda df: rounds.append(1) or cut(df))

    def components(pairs):
        links = spark.createDataFrame(pairs, "src long, dst long")
        nodes = links.select(F.explode(F.array("src", "dst")).alias("node"))
        return {r.node: r.component for r in entity.connected_components(nodes, links).collect()}

    assert components([(1, 2), (3, 1), (5, 9), (9, 9)]) == {1: 1, 2: 1, 3: 1, 5: 5, 9: 5}
    assert len(rounds) == 1
    assert components([(i, i + 1) for i in range(20)] + [(40, 30), (40, 31)]) == {**dict.fromkeys(range(21), 0), 30: 30, 31: 30, 40: 30}
