"""Stable sharding by jump consistent hashing.

A key's shard follows from the key and the number of shards alone; no table of
shard positions is kept.  A key visits a growing series of shard numbers, each
drawn from a hash of the key and the number before, and rests at the last one
below the shard count.  One more shard therefore takes keys only into itself.

NULL keys share one shard; NULL texts count as empty.  Repeated rows get slots
of their own.  Empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARDS = 8
_MOST_JUMPS = 64
_SLOT_RANGES = 4096


def jump_shard(key: Column | str, shards: int) -> Column:
    """The shard, 0 to ``shards`` - 1, of ``key``."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(state: Column, _: Column) -> Column:
        at = state["next"]
        draw = (F.shiftrightunsigned(F.xxhash64(key, at), 11) + F.lit(1)) / F.lit(float(1 << 53))
        after = F.least(F.floor((at + F.lit(1)) / draw), F.lit(shards)).cast("long")
        return F.when(at >= shards, state).otherwise(F.struct(at.alias("shard"), after.alias("next")))

    def jumps(state: Column, most: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(most)), state, jump)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    state = jumps(start, min(shards, _MOST_JUMPS))
    if shards > _MOST_JUMPS:  # a key hardly ever needs this many jumps, and never more than shards
        state = F.when(state["next"] >= shards, state).otherwise(jumps(state, shards))
    return state["shard"].cast("int")


def number_slots(rows: DataFrame, shard: str, identity: list[str], slot: str = "slot") -> DataFrame:
    """Add a number to every row, gapless from 0 within each ``shard``.

    The order is that of a hash of ``identity``.  Equal rows are counted before
    they are moved, and each shard is numbered in 4096 hash ranges at once, so
    neither a large shard nor a row that repeats often rests on one task.  Of
    ``rows`` only ``shard`` and ``identity`` remain.
    """
    keys = [shard, *identity]
    counted = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies"))
               .withColumn("_order", F.xxhash64(*identity))
               .withColumn("_range", F.pmod(F.shiftright("_order", 52), F.lit(_SLOT_RANGES)).cast("int")))
    before = Window.partitionBy(shard).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (counted.groupBy(shard, "_range").agg(F.sum("_copies").alias("_size"))
              .select(shard, "_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_first")))
    within = (Window.partitionBy(shard, "_range").orderBy("_order", *identity)
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (counted.withColumn("_ahead", F.coalesce(F.sum("_copies").over(within), F.lit(0)))
              .join(F.broadcast(ranges), [shard, "_range"]))  # at most 4096 rows a shard
    return (placed.withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1)))
            .select(*keys, (F.col("_first") + F.col("_ahead") + F.col("_copy")).alias(slot)))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put every document into one of eight shards by its id and number it there.

    ``grown_shard`` is where the document would be with nine shards.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    sized = documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                             F.crc32(text).alias("text_crc32"), jump_shard(F.col("doc_id"), SHARDS).alias("shard"))
    numbered = number_slots(sized, "shard", ["doc_id", "size", "text_crc32"])
    return numbered.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                           jump_shard(F.col("doc_id"), SHARDS + 1).alias("grown_shard"))
