"""Key-based merges of a source into a target.

``upsert`` follows the merge strategy of incremental models: a source row
updates the target row with equal keys (only the columns the source has),
other source rows are inserted, and nothing is deleted.  NULL keys never
match.  When the source carries every target column this is a row replace,
done as an anti join plus a union; otherwise it is a full outer join that
keeps target-only columns of matched rows and adds source-only columns
(NULL in rows the source does not touch).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys``; output has the union of their columns."""
    keys = list(keys)
    if set(target.columns) <= set(source.columns):
        kept = target.join(source.select(*keys), on=keys, how="left_anti")
        # a NULL key matches nothing, but a row that an earlier merge added is not added again
        keyless = F.lit(False)
        for key in keys:
            keyless = keyless | F.col(key).isNull()
        added = source.where(keyless).select(*[F.col(c).alias(f"_s_{c}") for c in target.columns])
        same = F.lit(True)
        for column in target.columns:
            same = same & F.col(column).eqNullSafe(F.col(f"_s_{column}"))
        kept = kept.where(~keyless).unionByName(kept.where(keyless).join(added, same, "left_anti"))
        return kept.unionByName(source, allowMissingColumns=True)
    return merge_columns(target, source, keys)


def merge_columns(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Column-level merge: matched rows take the source's values for the source's columns."""
    keys = list(keys)
    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in target.columns], F.lit(True).alias("_t_hit"))
    s = source.select(*[F.col(c).alias(f"_s_{c}") for c in source.columns], F.lit(True).alias("_s_hit"))
    cond = [F.col(f"_t_{k}") == F.col(f"_s_{k}") for k in keys]
    joined = t.join(s, on=cond, how="full_outer")
    from_source = F.col("_s_hit").isNotNull()
    out = []
    columns = list(target.columns) + [c for c in source.columns if c not in target.columns]
    for c in columns:
        if c in source.columns and c in target.columns:
            out.append(F.when(from_source, F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")).alias(c))
        elif c in source.columns:
            out.append(F.col(f"_s_{c}").alias(c))
        else:
            out.append(F.col(f"_t_{c}").alias(c))
    return joined.select(*out)
