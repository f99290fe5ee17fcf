"""Type-2 history (slowly changing dimension) by checked columns.

A run compares the open versions with an extract in one full outer join on
the key.  A new key opens a version; a NULL-safe change in any checked
column closes the open version at the run time and opens another; with hard
deletes a key missing from the extract has its version closed, and a key
that returns opens a new one.  Versions carry the values of the extract
that opened them.

Storage is partitioned by ``segment``: ``open`` holds the current versions
and ``closed_<run>`` the versions a run closed.  A run rewrites only those
two partitions; closed history is never read or rewritten again.  Rows a
run closes are merged with what that run's segment already holds, so
rerunning a run changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import ts_lit
from tessera.sources.tables import PartitionedTable

OPEN_SEGMENT = "open"


@dataclass(frozen=True)
class VersionColumns:
    """Names of the version columns; ``prefixed`` gives the same names with a prefix."""

    scd_id: str = "scd_id"
    updated_at: str = "updated_at"
    valid_from: str = "valid_from"
    valid_to: str = "valid_to"

    @classmethod
    def prefixed(cls, prefix: str) -> VersionColumns:
        return cls(*(f"{prefix}{n}" for n in ("scd_id", "updated_at", "valid_from", "valid_to")))

    def names(self) -> list[str]:
        return [self.scd_id, self.updated_at, self.valid_from, self.valid_to]


def latest_per_key_values(extract: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """One row per key: the greatest tuple of ``values`` (NULL lowest); copies count once."""
    best = F.max(F.struct(*values)).alias("_v")
    return extract.groupBy(key).agg(best).select(key, *[F.col(f"_v.{c}").alias(c) for c in values])


def closed_segment(run_time: datetime) -> str:
    return "closed_" + run_time.strftime("%Y%m%dT%H%M%S%f")


@dataclass
class HistoryTable:
    path: str
    key: str
    values: list[str]
    value_types: dict[str, T.DataType]
    cols: VersionColumns

    @property
    def schema(self) -> T.StructType:
        fields = [T.StructField(self.key, T.StringType())]
        fields += [T.StructField(c, self.value_types[c]) for c in self.values]
        fields += [T.StructField(c, T.StringType() if c == self.cols.scd_id else T.TimestampType())
                   for c in self.cols.names()]
        fields += [T.StructField("segment", T.StringType())]
        return T.StructType(fields)

    @property
    def storage(self) -> PartitionedTable:
        return PartitionedTable(self.path, self.schema, "segment")

    def read(self, spark: SparkSession) -> DataFrame:
        """Every version, without the storage segment."""
        return self.storage.read(spark).drop("segment")


def snapshot_run(history: HistoryTable, extract: DataFrame, check_cols: Sequence[str],
                 run_time: datetime, hard_deletes: bool) -> None:
    """Apply one extract to the history at ``run_time``; a run older than the latest changes nothing."""
    spark = extract.sparkSession
    key, vc, values = history.key, history.cols, history.values
    run = ts_lit(run_time)
    segment = closed_segment(run_time)
    if history.storage.exists(spark):
        # names tell the runs that closed versions; closed history is not opened
        if any(name > segment for name in history.storage.partitions(spark) if name != OPEN_SEGMENT):
            return
        if history.storage.read_stored(spark, [OPEN_SEGMENT]).agg(F.max(F.col(vc.valid_from) > run)).first()[0]:
            return
    incoming = latest_per_key_values(extract, key, values)
    empty = spark.createDataFrame([], history.schema)
    stored = history.storage.read_stored(spark, [OPEN_SEGMENT, segment]) if history.storage.exists(spark) else empty
    current = stored.where(F.col("segment") == OPEN_SEGMENT).drop("segment")
    already_closed = stored.where(F.col("segment") == segment)

    o = current.select(*[F.col(c).alias(f"o_{c}") for c in current.columns], F.lit(True).alias("o_hit"))
    e = incoming.select(*[F.col(c).alias(f"e_{c}") for c in incoming.columns], F.lit(True).alias("e_hit"))
    j = o.join(e, F.col(f"o_{key}") == F.col(f"e_{key}"), "full_outer")
    o_hit, e_hit = F.col("o_hit").isNotNull(), F.col("e_hit").isNotNull()
    same = F.lit(True)
    for c in check_cols:
        same = same & F.col(f"o_{c}").eqNullSafe(F.col(f"e_{c}"))
    changed = o_hit & e_hit & ~same
    gone = o_hit & ~e_hit
    close = changed | gone if hard_deletes else changed
    opens = e_hit & (~o_hit | changed)

    old_cols = [F.col(f"o_{c}").alias(c) for c in [key] + values + [vc.scd_id, vc.updated_at, vc.valid_from]]
    closed = j.where(close).select(*old_cols, run.alias(vc.valid_to), F.lit(segment).alias("segment"))
    kept = j.where(o_hit & ~close).select(*old_cols, F.col(f"o_{vc.valid_to}").alias(vc.valid_to),
                                          F.lit(OPEN_SEGMENT).alias("segment"))
    scd_id = F.md5(F.concat_ws("|", F.col(f"e_{key}"), F.lit(run_time.isoformat())))
    opened = j.where(opens).select(
        F.col(f"e_{key}").alias(key), *[F.col(f"e_{c}").alias(c) for c in values],
        scd_id.alias(vc.scd_id), run.alias(vc.updated_at), run.alias(vc.valid_from),
        F.lit(None).cast("timestamp").alias(vc.valid_to), F.lit(OPEN_SEGMENT).alias("segment"),
    )
    closed_all = already_closed.unionByName(closed).dropDuplicates([vc.scd_id])
    rows = kept.unionByName(opened).unionByName(closed_all)
    history.storage.replace_partitions(rows, [OPEN_SEGMENT, segment])


def timeline_versions(entries: DataFrame, key: str, values: Sequence[str], extracts: Sequence[datetime],
                      cols: VersionColumns) -> DataFrame:
    """Versions from the dated entries of each key, whatever order they arrived in.

    ``entries`` holds ``key``, ``at``, ``ends`` and ``values``, at most one row per key
    and instant.  An entry with ``ends`` closes the open version; any other opens one
    if none is open or a value changed.  ``extracts`` are the instants of full
    extracts, each of which closes the keys that have no entry at that instant.
    """
    timeline = Window.partitionBy(key).orderBy("at")
    content = F.struct("ends", *values)
    missed = F.array_min(F.filter(F.array(*[ts_lit(t) for t in extracts]).cast("array<timestamp>"), lambda t: t > F.col("at")))
    rows = entries.withColumns({
        "_next": F.lead("at").over(timeline),
        "_same": F.lead(content).over(timeline).eqNullSafe(content),
        "_missed": missed,
    })
    # when the state after this entry stops: at an extract without the key, or at a different next entry
    rows = rows.withColumn("_until", F.when(F.col("_next").isNull() | (F.col("_missed") < F.col("_next")), F.col("_missed"))
                           .when(~F.col("_same"), F.col("_next")))
    starts = F.lag("at").over(timeline).isNull() | F.lag("_until").over(timeline).isNotNull()
    rows = rows.withColumn("_starts", starts.cast("int")).withColumn("_version", F.sum("_starts").over(timeline))
    versions = rows.where(~F.col("ends")).groupBy(key, "_version", *values).agg(
        F.min("at").alias(cols.valid_from), F.max("_until").alias(cols.valid_to))
    scd_id = F.md5(F.concat_ws("|", key, F.unix_micros(cols.valid_from).cast("string")))
    return versions.withColumns({cols.scd_id: scd_id, cols.updated_at: F.col(cols.valid_from)}).select(
        key, *values, *cols.names())


def extract_runs(raw: DataFrame, ts_col: str) -> list[tuple]:
    """The extracts of a register: one per calendar date of ``ts_col``, with its run time.

    Returns (date, run time) pairs in date order; the run time is the
    date's greatest extract instant.  One small row per extract reaches
    the driver.
    """
    runs = raw.groupBy(F.to_date(ts_col).alias("d")).agg(F.max(ts_col).alias("t")).orderBy("d")
    # collected timestamps are naive local times; make them explicit UTC instants
    return [(r.d, r.t.astimezone(timezone.utc)) for r in runs.collect() if r.d is not None]
