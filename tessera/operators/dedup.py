"""Keep one row per key.

The newest row is chosen with a ``max`` over a struct of the ordering
columns followed by the payload.  That is a grouped aggregate, so Spark
combines map-side before the shuffle: a hot key (one customer holding a
tenth of the orders, or all NULL ids) is reduced to one row per input
partition instead of landing whole in one task, as a window would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (compared in turn, NULL lowest).

    Remaining columns break any tie left, so the pick is deterministic; rows
    that tie on every column are copies and count once.  NULL keys form one
    group.  Column order and names are kept.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest]).select(*df.columns)

