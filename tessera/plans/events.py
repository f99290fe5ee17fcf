"""Event jobs: scans of the message log, log maintenance and the landing streams."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schemas
from tessera.session import DATA_NOW, new_work_dir, use_utc
from tessera.sources.files import read_source
from tessera.sources.tables import cut_lineage
from tessera.streaming import dedup, events, landing
from tessera.streaming import log as mlog
from tessera.streaming.compaction import CompactedLanding
from tessera.streaming.messages import message_rows, parse_messages

MESSAGES = "event_messages"
OFFSETS = "consumer_offsets"
LANDING_GROUP = "bronze-landing"
REPLICA_GROUP = "bronze-landing-replica"
RETENTION = timedelta(hours=24)
REPLAY_START = 500
REPLAY_MAX = 100
ENVELOPE_TOPIC = "pedidos"
ENVELOPE_PARTITIONS = 4


def raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_source(spark, data_dir, MESSAGES, schemas.EVENT_MESSAGES)


def parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_messages(raw_messages(spark, data_dir), DATA_NOW)


def message_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log's messages as typed rows with the default values; unreadable bodies skipped."""
    return message_rows(parsed_messages(spark, data_dir))


def stream_envelope_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = events.envelope(parsed_messages(spark, data_dir), DATA_NOW)
    return rows.select("path", "_event_id", "_event_type", "_source", "_partition", "_offset", "_topic",
                       "_ingested_at")


def stream_event_time_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = events.event_time_partitions(parsed_messages(spark, data_dir))
    return rows.select("path", "event_time", "event_date", "event_hour")


def stream_event_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every message by the event rules; rejected ones also go to a quarantine table."""
    rows = events.validation(parsed_messages(spark, data_dir))
    events.rejected_rows(rows).write.parquet(f"{new_work_dir(spark, 'validation')}/quarantine")
    return rows.select("path", "source_out", "reasons", "is_valid")


def stream_payload_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = events.payload_columns(parsed_messages(spark, data_dir))
    return rows.select("path", "topic", "event_type", "pedido", "cliente", "produto")


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.schema_drift(parsed_messages(spark, data_dir))


def consumer_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = raw_messages(spark, data_dir).select("path")
    commits = read_source(spark, data_dir, OFFSETS, schemas.CONSUMER_OFFSETS)
    return mlog.consumer_lag(messages, commits)


def retention_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the messages inside the retention to a new log location; count removed per topic."""
    messages = raw_messages(spark, data_dir)
    mlog.write_survivors(messages, DATA_NOW, RETENTION, f"{new_work_dir(spark, 'retention')}/log")
    return mlog.retention_counts(messages.select("path", "_file_modified_at"), DATA_NOW, RETENTION)


def offset_range_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    return mlog.replay_range(raw_messages(spark, data_dir).select("path", "body"), REPLAY_START, REPLAY_MAX)


def message_envelope_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders as keyed messages routed to 4 partitions, written one JSON file per message."""
    from tessera.plans.orders import raw_orders

    rows = raw_orders(spark, data_dir)
    msgs = cut_lineage(mlog.keyed_messages(rows, ENVELOPE_TOPIC, "cliente_id", ENVELOPE_PARTITIONS,
                                           ["_loaded_at", "pedido_id"]))
    mlog.write_message_files(msgs, f"{new_work_dir(spark, 'envelope')}/log")
    return msgs


def _landing_paths(spark: SparkSession, label: str, group: str) -> tuple[str, landing.LandingPaths]:
    work = new_work_dir(spark, label)
    return work, landing.LandingPaths(
        log=f"{work}/log", landing=f"{work}/bronze/streaming/{group}", checkpoint=f"{work}/checkpoints/{group}")


def event_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the whole message log through the stream and return the landed table."""
    _, paths = _landing_paths(spark, "landing", LANDING_GROUP)
    landing.write_log_segments(raw_messages(spark, data_dir), paths.log)
    landing.run_to_end(landing.start_landing(spark, paths))
    return landing.read_group(spark, paths.landing)


def _arrivals(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The messages of the first and of the second half of the log's time."""
    bounds = messages.agg(F.min("_file_modified_at").alias("lo"), F.max("_file_modified_at").alias("hi")).first()
    cut = bounds.lo + (bounds.hi - bounds.lo) / 2 if bounds.lo is not None else None
    early = F.col("_file_modified_at") <= F.lit(cut) if cut is not None else F.lit(True)
    return messages.where(early), messages.where(~early)


def event_landing_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the stream part way, let new messages arrive, restart from the checkpoint.

    A second consumer group with its own checkpoint lands its own full copy.
    """
    work, paths = _landing_paths(spark, "restart", LANDING_GROUP)
    early, late = _arrivals(raw_messages(spark, data_dir))
    landing.write_log_segments(early, paths.log)
    first = landing.start_landing(spark, paths, once=False, interval_s=1)
    landing.stop_after_batches(first, batches=2)
    landing.write_log_segments(late, paths.log)
    landing.run_to_end(landing.start_landing(spark, paths))
    replica = landing.LandingPaths(paths.log, f"{work}/bronze/streaming/{REPLICA_GROUP}",
                                   f"{work}/checkpoints/{REPLICA_GROUP}")
    landing.run_to_end(landing.start_landing(spark, replica))
    return landing.read_group(spark, paths.landing)


def landing_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed files per hour while the stream is under way and again at its end; files per hour before and after.

    Between the merges new messages arrive; the stream goes on from its checkpoint and adds late events to merged hours, too.
    """
    work, paths = _landing_paths(spark, "compaction", LANDING_GROUP)
    landed = CompactedLanding(paths.landing, f"{work}/bronze/streaming-merged/{LANDING_GROUP}", landing.read_group)
    early, late = _arrivals(raw_messages(spark, data_dir))
    landing.write_log_segments(early, paths.log)
    landing.stop_after_batches(landing.start_landing(spark, paths, once=False, interval_s=1), batches=2)
    landed.compact(spark)
    landing.write_log_segments(late, paths.log)
    landing.run_to_end(landing.start_landing(spark, paths))
    before = cut_lineage(landed.hours(spark).select(F.struct("event_date", "event_hour").alias("hour"), F.col("files").alias("arquivos_antes")))
    landed.compact(spark)
    after = landed.hours(spark).withColumn("hour", F.struct("event_date", "event_hour"))
    return after.join(before, "hour").select("event_date", "event_hour", F.col("rows").alias("linhas"),
                                             F.col("files").alias("arquivos"), "arquivos_antes")


def event_landing_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land only valid events, CPFs masked; rejected messages go to a quarantine with reasons."""
    work, paths = _landing_paths(spark, "validated", LANDING_GROUP)
    landing.write_log_segments(raw_messages(spark, data_dir), paths.log)
    landing.run_to_end(landing.start_landing(
        spark, paths, validate=True, quarantine=f"{work}/bronze/quarantine",
        quarantine_checkpoint=f"{work}/checkpoints/quarantine"))
    return landing.read_group(spark, paths.landing)


def hourly_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one batch of landed rows under event_date / event_hour folders; rows per folder."""
    location = f"{new_work_dir(spark, 'hourly')}/bronze/streaming"
    rows = events.landed_rows(parsed_messages(spark, data_dir))
    (rows.hint("rebalance", "event_date", "event_hour").write.mode("append")
     .partitionBy("event_date", "event_hour").option("compression", "snappy").parquet(location))
    written = landing.read_landed(spark, location)
    return written.groupBy("event_date", "event_hour").agg(F.count(F.lit(1)).alias("rows"))


def partitioned_landing_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = event_landing_stream(spark, data_dir)
    return landed.select("_topic", "_partition", "_offset", "event_id", "event_type", "event_date", "event_hour")


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and keep the earliest copy of each (topic, event id)."""
    work = new_work_dir(spark, "dedup")
    log, copies = f"{work}/log", f"{work}/silver/event_copies"
    landing.write_log(raw_messages(spark, data_dir), log)
    parsed = parse_messages(landing.read_log_stream(spark, log), DATA_NOW)
    messages = parsed.select(*dedup.KEPT_COLUMNS, "timestamp")
    landing.run_to_end([dedup.start_copies(messages, copies, f"{work}/checkpoints/dedup")])
    return dedup.read_kept(spark, copies, messages.schema).select(*dedup.KEPT_COLUMNS)


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statements over the raw tables that state what the log jobs return.

_POSITIONS = """
SELECT split_part(path, '/', 1) AS topic,
       CAST(regexp_extract(path, '/partition_([0-9]+)/', 1) AS INTEGER) AS log_partition,
       CAST(regexp_extract(path, '/([0-9]+)\\.json$', 1) AS BIGINT) AS log_offset, body
FROM event_messages
"""

CONSUMER_LAG_REPORT_SQL = f"""
WITH pos AS ({_POSITIONS}),
ends AS (SELECT topic, log_partition, max(log_offset) + 1 AS end_offset FROM pos GROUP BY 1, 2),
groups AS (SELECT DISTINCT group_id FROM consumer_offsets),
latest AS (SELECT group_id, topic, log_partition, next_offset FROM (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, log_partition
                               ORDER BY committed_at DESC, next_offset DESC) AS rn FROM consumer_offsets)
  WHERE rn = 1)
SELECT g.group_id, e.topic, e.log_partition, e.end_offset,
       coalesce(l.next_offset, 0) AS committed_offset,
       greatest(0, e.end_offset - coalesce(l.next_offset, 0)) AS lag
FROM ends e CROSS JOIN groups g
LEFT JOIN latest l ON l.group_id = g.group_id AND l.topic = e.topic AND l.log_partition = e.log_partition
"""

RETENTION_PURGE_SQL = """
SELECT split_part(path, '/', 1) AS topic,
       count(*) FILTER (WHERE _file_modified_at < TIMESTAMPTZ '2026-06-30 06:00:00+00') AS removed,
       count(*) FILTER (WHERE _file_modified_at >= TIMESTAMPTZ '2026-06-30 06:00:00+00') AS kept
FROM event_messages GROUP BY 1
"""

OFFSET_RANGE_REPLAY_SQL = f"""
WITH pos AS ({_POSITIONS})
SELECT topic, log_partition, log_offset, body FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, log_partition ORDER BY log_offset) AS rn
  FROM pos WHERE log_offset >= 500) WHERE rn <= 100
"""
