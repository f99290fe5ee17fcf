"""Incremental windows: the silver lookback and the gold month watermark.

Both compare the raw date column with a literal date, so the predicate is
pushed into the Parquet scan (row-group and partition pruning) instead of
being evaluated on a formatted month string after the read.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import date_lit, month_start, shift_month


def lookback_start(as_of: datetime, days: int) -> date:
    """The first date inside a lookback of ``days`` before the run date (inclusive)."""
    return as_of.date() - timedelta(days=days)


def lookback_filter(df: DataFrame, date_col: str, as_of: datetime, days: int) -> DataFrame:
    """Rows dated on or after run date minus ``days``; no upper bound; NULL dates dropped."""
    return df.where(F.col(date_col) >= date_lit(lookback_start(as_of, days)))


def month_watermark(latest_month: str | None, months: int) -> str | None:
    """The target's latest 'yyyy-MM' minus ``months`` (so months + 1 months are covered)."""
    if latest_month is None:
        return None
    return shift_month(latest_month, -months)


def latest_target_month(target: DataFrame, month_col: str = "ano_mes") -> str | None:
    """The greatest month of the target (one scalar to the driver); NULL when empty."""
    return target.agg(F.max(month_col)).first()[0]


def month_watermark_filter(df: DataFrame, date_col: str, watermark: str | None) -> DataFrame:
    """Rows dated from the first day of the watermark month on; NULL dates dropped.

    A NULL watermark (empty target) keeps every dated row.
    """
    if watermark is None:
        return df.where(F.col(date_col).isNotNull())
    return df.where(F.col(date_col) >= date_lit(month_start(watermark)))
