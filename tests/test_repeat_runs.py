"""Results that must not depend on data size, repeated runs or earlier table contents."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.history import HistoryTable, VersionColumns, closed_segment, snapshot_run
from tessera.operators.metrics import approx_quantiles
from tessera.plans.products import one_hot
from tessera.session import new_work_dir
from tessera.sources.tables import PartitionedTable, commit_together, replace_table


def test_replaced_table_has_only_its_own_columns(spark):
    root = new_work_dir(spark, "replace")
    replace_table(spark, "replaced_rows", spark.range(3).select("id", F.lit("a").alias("old")), root)
    assert replace_table(spark, "replaced_rows", spark.range(2).withColumn("new", F.lit(1)), root) == 2
    assert spark.table("replaced_rows").columns == ["id", "new"]
    with pytest.raises(Exception, match="stop"):
        replace_table(spark, "replaced_rows", spark.range(1).select(F.raise_error(F.lit("stop")).alias("x")), root)
    assert spark.table("replaced_rows").count() == 2
    # the rows are written, but the name can't be given
    with pytest.raises(Exception):
        replace_table(spark, "replaced_rows.no.such.place", spark.range(1), root)
    assert spark.table("replaced_rows").count() == 2


def _two_tables(root):
    schema = T.StructType.fromDDL("part string, id long")
    return [PartitionedTable(f"{root}/{name}", schema, "part", versions=f"{root}/versions") for name in "ab"]


def test_tables_change_together_or_not_at_all(spark):
    a, b = _two_tables(new_work_dir(spark, "versions"))
    rows = spark.createDataFrame([("x", 1), ("y", 2), (None, 3)], a.schema)
    assert not a.exists(spark) and a.partitions(spark) == []
    commit_together([a.prepare_overwrite(rows), b.prepare_overwrite(rows.where("id > 5"))])
    assert a.partitions(spark) == ["x", "y", None] and b.exists(spark) and b.read(spark).count() == 0
    reader = a.read(spark)
    new = spark.createDataFrame([("x", 10)], a.schema)
    pending = [a.prepare_partitions(new, [None]), b.prepare_overwrite(new)]
    # stored but not committed: both tables are as they were
    assert sorted(r.id for r in a.read(spark).collect()) == [1, 2, 3] and b.read(spark).count() == 0
    assert sorted(r.id for r in pending[0].preview().collect()) == [2, 10]
    commit_together(pending)
    assert sorted(r.id for r in a.read(spark).collect()) == [2, 10] and b.read(spark).first().id == 10
    assert sorted(r.id for r in reader.collect()) == [1, 2, 3]  # a reader that began before goes on
    b.replace_partitions(new.limit(0), ["x"])
    assert b.partitions(spark) == [] and sorted(r.id for r in a.read(spark).collect()) == [2, 10]


def test_a_history_run_opens_no_closed_segment(spark):
    history = HistoryTable(f"{new_work_dir(spark, 'history')}/h", "k", ["v"], {"v": T.StringType()}, VersionColumns())
    days = [datetime(2026, 1, d, tzinfo=timezone.utc) for d in (1, 2, 3)]
    for day, value in zip(days, "123"):
        snapshot_run(history, spark.createDataFrame([("a", value)], "k string, v string"), ["v"], day, hard_deletes=True)
    opened = history.storage.read_stored(spark, ["open", closed_segment(days[2])]).inputFiles()
    assert opened and not any(closed_segment(days[1]) in name for name in opened)
    assert history.read(spark).count() == 3


def test_rerunning_an_earlier_extract_changes_nothing(spark):
    history = HistoryTable(f"{new_work_dir(spark, 'history')}/h", "k", ["v"], {"v": T.StringType()}, VersionColumns())
    days = [datetime(2026, 1, d, tzinfo=timezone.utc) for d in (1, 2)]
    extracts = [spark.createDataFrame(rows, "k string, v string") for rows in ([("a", "1"), ("b", "1")], [("a", "2")])]
    for day, extract in zip(days, extracts):
        snapshot_run(history, extract, ["v"], day, hard_deletes=True)
    once = sorted(map(str, history.read(spark).collect()))
    assert len(once) == 3
    for day, extract in zip(days, extracts):
        snapshot_run(history, extract, ["v"], day, hard_deletes=True)
        assert sorted(map(str, history.read(spark).collect())) == once


def test_one_hot_has_no_limit_and_merges_spellings(spark):
    rows = [(i, f"c{i:04d}") for i in range(300)] + [(300, "Pet Shop"), (301, "pet-shop"), (302, None), (303, "")]
    found = {r.id: (r.feature, r.position, r["size"]) for r in
             one_hot(spark.createDataFrame(rows, "id int, categoria string")).collect()}
    assert found[7] == ("is_c0007", 7, 301)
    assert found[300] == found[301] == ("is_pet_shop", 300, 301)
    assert found[302] == found[303] == (None, None, 301)


def test_quantiles_of_nothing_are_null(spark):
    empty = spark.createDataFrame([(None,)], "x double")
    assert [tuple(r) for r in approx_quantiles(empty, "x", [0.25, 0.5]).collect()] == [(0.25, None), (0.5, None)]
