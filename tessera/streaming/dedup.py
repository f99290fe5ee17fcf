"""Streaming deduplication of redelivered events.

For each (topic, event_id) the kept copy is the one with the earliest message
timestamp, then the lowest partition, then the lowest offset.  The stream only appends
the wanted columns of each message to a table: a micro-batch writes in proportion to
its own size, a restart continues from the checkpoint, and no state is kept per event.
The earliest copy is chosen when the table is read, so it does not matter how late or
in which order copies arrive.  Messages without an event id all stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.sources.tables import path_exists

KEPT_COLUMNS = ["path", "topic", "partition", "offset", "event_id", "event_type"]
COPY_ORDER = ["timestamp", "partition", "offset", "path"]


def has_event_id() -> F.Column:
    e = F.col("event_id")
    return e.isNotNull() & (e != "")


def keep_earliest(messages: DataFrame) -> DataFrame:
    """Each event once, by its earliest copy; a minimum, so copies are reduced before the shuffle."""
    keys = ["topic", "event_id"]
    rest = [c for c in messages.columns if c not in keys + COPY_ORDER]
    best = F.min(F.struct(*COPY_ORDER, *rest)).alias("_best")
    keyed = messages.where(has_event_id()).groupBy(*keys).agg(best).select(*keys, "_best.*")
    return keyed.unionByName(messages.where(~has_event_id()))


def start_copies(messages: DataFrame, location: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append streamed messages to the table of copies at ``location``, each exactly once."""
    writer = messages.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if once else writer).start(location)


def read_kept(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """The kept copies of everything streamed to ``location`` so far."""
    if not path_exists(spark, location, schema):
        return spark.createDataFrame([], schema)
    return keep_earliest(spark.read.schema(schema).parquet(location))
