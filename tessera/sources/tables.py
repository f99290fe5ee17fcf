"""Stored tables: partitioned Parquet folders and named catalog tables.

``PartitionedTable`` keeps a table as Parquet partitioned by one column.  Every write
goes to a folder of its own, and a small list of versions says which folder holds
each partition now.  Adding one file to that list switches to the new state, for
one table or for several at once.  So readers see a write whole or not at all, a
write that stops half way changes nothing, and a merge rewrites only the partitions
it touches.  One writer at a time may change the tables of a list.  Folders that no
partition uses any more stay until they are deleted from outside.

``replace_table`` publishes a DataFrame under a catalog name by writing a new
folder and then pointing the name at it in one step.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.merge import upsert
from tessera.session import checkpoint_root

_SAFE_PARTITION = re.compile(r"^[A-Za-z0-9_.\-]+$")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a plan reading it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    try:
        spark.read.schema(schema).parquet(path)
        return True
    except AnalysisException:
        return False


_VERSIONS = "table string, partition string, folder string, commit string"


def _current(spark: SparkSession, versions: str, table: str) -> tuple[str, dict[str, str] | None]:
    """The last commit in a list of versions, and the folder of each partition of ``table`` (None if it isn't there)."""
    if not path_exists(spark, versions, T.StructType.fromDDL(_VERSIONS)):
        return "", None
    rows = spark.read.schema(_VERSIONS).parquet(versions)
    last = rows.agg(F.max("commit")).first()[0] or ""
    found = {r.partition: r.folder for r in rows.where((F.col("commit") == last) & (F.col("table") == table)).collect()}
    return last, {k: v for k, v in found.items() if k} if found else None


@dataclass
class PartitionedTable:
    """A Parquet table partitioned by ``partition_col``.

    ``schema`` lists the data columns.  When ``derive`` is given, the
    partition column is computed from each row (and hidden from readers);
    otherwise it is one of the data columns.  Tables that are to change together
    share the folder ``versions``; by default a table has its own.
    """

    path: str
    schema: T.StructType
    partition_col: str
    derive: Callable[[], Column] | None = None
    versions: str | None = None

    def __post_init__(self):
        self.versions = self.versions or f"{self.path}/_versions"

    @property
    def stored_schema(self) -> T.StructType:
        if self.derive is None:
            return self.schema
        return T.StructType(self.schema.fields + [T.StructField(self.partition_col, T.StringType())])

    def exists(self, spark: SparkSession) -> bool:
        return _current(spark, self.versions, self.path)[1] is not None

    def partitions(self, spark: SparkSession) -> list[str | None]:
        """Values of the partitions that hold rows, from the list of versions alone."""
        folders = _current(spark, self.versions, self.path)[1] or {}
        return sorted((None if v == _NULL_PARTITION else v for v in folders), key=lambda v: (v is None, v))

    def read_stored(self, spark: SparkSession, partitions: Iterable[str | None] | None = None) -> DataFrame:
        """Rows of all or of some ``partitions``, with the partition column; no other folder is opened."""
        folders = _current(spark, self.versions, self.path)[1] or {}
        if partitions is not None:
            wanted = {_NULL_PARTITION if v is None else v for v in partitions}
            folders = {v: folder for v, folder in folders.items() if v in wanted}
        return self._open(spark, folders)

    def _open(self, spark: SparkSession, folders: dict[str, str]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], self.stored_schema)
        paths = [f"{self.path}/{folder}/{self.partition_col}={value}" for value, folder in sorted(folders.items())]
        return (spark.read.schema(self.stored_schema).option("basePath", self.path).parquet(*paths)
                .select(*self.stored_schema.fieldNames()))

    def read(self, spark: SparkSession) -> DataFrame:
        """The table's rows with its declared data columns."""
        return self.read_stored(spark).select(*self.schema.fieldNames())

    def _with_partition(self, df: DataFrame) -> DataFrame:
        df = df.select(*self.schema.fieldNames())
        if self.derive is not None:
            df = df.withColumn(self.partition_col, self.derive())
        return df

    def _store(self, rows: DataFrame) -> dict[str, str]:
        """Write ``rows`` (stored layout) to a new folder, which no reader knows yet; returns it for each partition."""
        folder = f"version={uuid.uuid4().hex[:12]}"
        # one shuffle by partition value, so each folder gets few files; AQE
        # splits a skewed value over several tasks and merges small ones
        (rows.hint("rebalance", self.partition_col).write.partitionBy(self.partition_col).parquet(f"{self.path}/{folder}"))
        files = rows.sparkSession.read.schema(self.stored_schema).parquet(f"{self.path}/{folder}").inputFiles()
        values = {m[1] for m in (re.search(f"/{self.partition_col}=([^/]*)/", name) for name in files) if m}
        for value in values:
            if not _SAFE_PARTITION.match(value):
                raise ValueError(f"unsupported partition value {value!r}")
        return dict.fromkeys(values, folder)

    def prepare_overwrite(self, df: DataFrame) -> PendingWrite:
        """The whole table replaced by ``df``, once committed."""
        return PendingWrite(self, df.sparkSession, self._store(self._with_partition(df)), None)

    def prepare_partitions(self, rows: DataFrame, partitions: Iterable[str | None]) -> PendingWrite:
        """``partitions`` and those of ``rows`` (stored layout) replaced by ``rows``, once committed."""
        stored = self._store(rows)
        return PendingWrite(self, rows.sparkSession, stored, {_NULL_PARTITION if v is None else v for v in partitions} | stored.keys())

    def prepare_merge(self, source: DataFrame, keys: Sequence[str]) -> PendingWrite:
        """An upsert of ``source`` by ``keys``, once committed.

        A source row replaces the target row with equal keys (NULL never
        matches) and other source rows are inserted; nothing is deleted.
        The partitions touched are those the source rows fall in plus, when
        the partition is not part of the key, those that currently hold a
        matching key (a row whose date moved leaves its old partition).
        """
        spark = source.sparkSession
        source = cut_lineage(source.select(*self.schema.fieldNames()))  # several steps below read it
        staged = self._with_partition(source)
        pcol = self.partition_col
        affected = {r[0] for r in staged.select(pcol).distinct().collect()}
        if affected and self.exists(spark):
            if pcol not in keys:
                elsewhere = [v for v in self.partitions(spark) if v not in affected]
                holders = (self.read_stored(spark, elsewhere).select(*keys, pcol)
                           .join(staged.select(*keys).distinct(), list(keys), "left_semi")
                           .select(pcol).distinct())
                affected |= {r[0] for r in holders.collect()}
            current = self.read_stored(spark, affected).select(*self.schema.fieldNames())
            staged = self._with_partition(upsert(current, source, keys))
        return self.prepare_partitions(staged, affected)

    def overwrite(self, df: DataFrame) -> None:
        """Replace the whole table with ``df`` (the full-refresh path)."""
        commit_together([self.prepare_overwrite(df)])

    def replace_partitions(self, rows: DataFrame, partitions: Sequence[str | None]) -> None:
        """Make ``partitions`` hold exactly ``rows`` (stored layout, partition column included)."""
        commit_together([self.prepare_partitions(rows, partitions)])

    def merge(self, source: DataFrame, keys: Sequence[str]) -> list[str | None]:
        """Upsert ``source`` by ``keys`` (see ``prepare_merge``); returns the partitions rewritten."""
        pending = self.prepare_merge(source, keys)
        commit_together([pending])
        return pending.partitions


@dataclass
class PendingWrite:
    """Partitions stored beside their table, to be checked before they become part of it.

    ``stored`` gives the new folder of each partition; ``replaced`` names the
    partitions that the write decides about, None for all.
    """

    table: PartitionedTable
    spark: SparkSession
    stored: dict[str, str]
    replaced: set[str] | None

    @property
    def partitions(self) -> list[str | None]:
        return sorted((None if v == _NULL_PARTITION else v for v in self.replaced or self.stored), key=lambda v: (v is None, v))

    def folders(self) -> dict[str, str]:
        """The folder of each of the table's partitions after the commit."""
        now = {} if self.replaced is None else _current(self.spark, self.table.versions, self.table.path)[1] or {}
        return {v: folder for v, folder in now.items() if v not in self.replaced} | self.stored

    def preview(self) -> DataFrame:
        """The table's rows as they are after the commit."""
        return self.table._open(self.spark, self.folders()).select(*self.table.schema.fieldNames())


def commit_together(writes: Sequence[PendingWrite]) -> None:
    """Make all ``writes`` current in one step; their tables share one list of versions."""
    versions, spark = writes[0].table.versions, writes[0].spark
    if any(write.table.versions != versions for write in writes):
        raise ValueError("tables that change together must share their versions")
    changed = {write.table.path: write.folders() for write in writes}
    last, _ = _current(spark, versions, "")
    # a table without rows is kept by an entry without a partition
    rows = [(path, *entry) for path, folders in changed.items() for entry in [("", ""), *folders.items()]]
    columns = "table string, partition string, folder string"
    state = spark.createDataFrame(rows, columns)
    if last:
        kept = spark.read.schema(_VERSIONS).parquet(versions).where((F.col("commit") == last) & ~F.col("table").isin(list(changed)))
        state = state.unionByName(kept.select("table", "partition", "folder"))
    # one file, which appears under its name when it is complete
    state.coalesce(1).write.mode("overwrite").parquet(f"{versions}/commit={int(last or 0) + 1:012d}")


def replace_table(spark: SparkSession, name: str, df: DataFrame, root: str) -> int:
    """Publish ``df`` as catalog table ``name``, replacing what it held; returns rows written.

    The rows go to a new folder under ``root``; only after the write
    succeeds does the name stand for them, with their own columns.  If that fails, too, it keeps standing for the old ones.  The count is observed during the
    write, so the data is read once.
    """
    from pyspark.sql import Observation

    location = f"{root.rstrip('/')}/{name}/version-{uuid.uuid4().hex[:12]}"
    obs = Observation(f"rows_{name}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(location)
    rows = int(obs.get["rows"])
    # a view is replaced in one step, columns included
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{location}`")
    return rows


def register_external(spark: SparkSession, name: str, location: str, columns: T.StructType) -> DataFrame:
    """Register ``name`` over Parquet files left in place, exposing only ``columns``.

    Nothing is copied; the table is refreshed on each call so files added
    to the location appear on the next read.
    """
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.fields)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet LOCATION '{location}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)
