"""Aggregates of a group beside each of its rows, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 64


def with_group_values(rows: DataFrame, key: str, **values: Column) -> DataFrame:
    """``rows`` with aggregates over all rows of the same ``key``; NULL keys drop out.

    Each row falls into one of 64 slots by its content.  A group's aggregates, combined
    before the shuffle, are repeated for the slots that it uses, and rows meet them by key
    and slot.  So a group that holds a third of all rows is joined in 64 parts, while a
    small group costs no more rows than it has.
    """
    slotted = rows.withColumn("_slot", F.pmod(F.xxhash64(*rows.columns), F.lit(SLOTS)).cast("int"))
    used = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_slot")))
    groups = slotted.groupBy(key).agg(used.alias("_used"), *[value.alias(name) for name, value in values.items()])
    slots = F.filter(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda slot: F.getbit("_used", slot) == 1)
    return slotted.join(groups.select(key, *values, F.explode(slots).alias("_slot")), [key, "_slot"]).drop("_slot")
