"""Data-quality checks.

Each check returns its violating rows: no rows means pass.  ``check_suite``
evaluates many row rules in one aggregate pass and reports one result row
per check.  Checks that group (unique, accepted values, relationships)
aggregate before they shuffle, so a hot value costs one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import date_lit, ts_lit, year_month


def check_not_null(df: DataFrame, columns: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """One row per (row, column) where the column is NULL, in a single scan.

    Output: ``check_column`` and the ``carry`` columns identifying the row.
    """
    flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    nulls = F.filter(flags, lambda x: x.isNotNull())
    any_null = None
    for c in columns:
        cond = F.col(c).isNull()
        any_null = cond if any_null is None else any_null | cond
    return (df.where(any_null)
            .select(F.explode(nulls).alias("check_column"), *carry))


def check_unique(df: DataFrame, column: str, count_name: str = "n") -> DataFrame:
    """Non-NULL values occurring in more than one row, with their counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1))


def check_unique_combination(df: DataFrame, columns: Sequence[str], count_name: str = "n") -> DataFrame:
    """Column tuples occurring in more than one row (NULLs group together)."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def check_accepted_values(df: DataFrame, column: str, accepted: Sequence[str],
                          count_name: str = "n") -> DataFrame:
    """Distinct non-NULL values outside ``accepted``, with their row counts."""
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.isin(list(accepted))).groupBy(column)
            .agg(F.count(F.lit(1)).alias(count_name)))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
                        count_name: str = "n") -> DataFrame:
    """Distinct non-NULL child keys with no parent row, with the child row counts.

    Both sides are reduced to distinct keys before the anti join.
    """
    keys = (child.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias(count_name)))
    parents = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull()).distinct()
    return keys.join(parents, on=column, how="left_anti")


def between_violation(c: Column, min_value=None, max_value=None, strictly: bool = False) -> Column:
    """True where a non-NULL value lies outside the (optional) bounds."""
    cond = F.lit(False)
    if min_value is not None:
        cond = cond | ((c <= min_value) if strictly else (c < min_value))
    if max_value is not None:
        cond = cond | ((c >= max_value) if strictly else (c > max_value))
    return c.isNotNull() & cond


def check_between(df: DataFrame, column: str, carry: Sequence[str], min_value=None, max_value=None,
                  strictly: bool = False) -> DataFrame:
    """Rows whose value lies outside the bounds (inclusive unless ``strictly``); NULL passes."""
    return df.where(between_violation(F.col(column), min_value, max_value, strictly)).select(*carry, column)


# A 'yyyy-MM' month: four ASCII digits, a dash and two ASCII digits, nothing else.
MONTH_PATTERN = r"^[0-9]{4}-[0-9]{2}\z"


def check_regex(df: DataFrame, column: str, pattern: str, count_name: str = "n") -> DataFrame:
    """Distinct non-NULL values that do not match ``pattern``, with row counts."""
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.rlike(pattern)).groupBy(column)
            .agg(F.count(F.lit(1)).alias(count_name)))


def contract_violations(actual: T.StructType, declared: T.StructType) -> list[tuple]:
    """Missing, extra and retyped columns between a stored and a declared schema."""
    act = {f.name: f.dataType.simpleString() for f in actual.fields}
    dec = {f.name: f.dataType.simpleString() for f in declared.fields}
    rows = []
    for name, typ in dec.items():
        if name not in act:
            rows.append((name, "missing", typ, None))
        elif act[name] != typ:
            rows.append((name, "retyped", typ, act[name]))
    for name, typ in act.items():
        if name not in dec:
            rows.append((name, "extra", None, typ))
    return rows


CONTRACT_RESULT = "column_name string, issue string, expected_type string, actual_type string"


def check_no_future_dates(df: DataFrame, date_col: str, today: date, carry: Sequence[str]) -> DataFrame:
    """Rows dated after ``today``; NULL dates pass."""
    return (df.where(F.col(date_col) > date_lit(today))
            .select(*carry, date_col, date_lit(today).alias("today")))


def check_negative(df: DataFrame, column: str, carry: Sequence[str]) -> DataFrame:
    """Rows whose value is below zero; NULL passes."""
    return df.where(F.col(column) < 0).select(*carry, column)


def check_prefix(df: DataFrame, column: str, prefix: str, carry: Sequence[str]) -> DataFrame:
    """Rows whose non-NULL value does not start with ``prefix``."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.startswith(prefix)).select(*carry, column)


def check_recency(silver: DataFrame, gold: DataFrame, eligible: Column) -> DataFrame:
    """One row when gold's latest month is behind silver's latest eligible month.

    Each side is a global aggregate fetched as one scalar; a NULL on
    either side gives no row.
    """
    silver_month = silver.where(eligible).agg(year_month(F.max("data_pedido"))).first()[0]
    gold_month = gold.agg(F.max("ano_mes")).first()[0]
    behind = silver_month is not None and gold_month is not None and gold_month < silver_month
    rows = [(silver_month, gold_month)] if behind else []
    return silver.sparkSession.createDataFrame(rows, "silver_ano_mes string, gold_ano_mes string")


def check_grains_covered(silver: DataFrame, gold: DataFrame, eligible: Column, watermark: str | None,
                         grain: Sequence[str]) -> DataFrame:
    """Distinct eligible silver grains from the watermark month on that gold lacks.

    NULL grain parts match nothing; a NULL watermark (empty gold) gives no rows.
    """
    spark = silver.sparkSession
    if watermark is None:
        return spark.createDataFrame([], ", ".join(f"{g} string" for g in grain))
    rows = silver.where(eligible).select(year_month("data_pedido").alias("ano_mes"), *[g for g in grain if g != "ano_mes"])
    rows = rows.where(F.col("ano_mes") >= F.lit(watermark)).select(*grain).distinct()
    cond = [rows[g] == gold[g] for g in grain]
    return rows.join(gold.select(*grain), on=cond, how="left_anti")


@dataclass
class RowRule:
    """A per-row rule of a suite: ``violates`` is True for a failing row."""

    name: str
    violates: Column
    severity: str = "error"


def suite_results(df: DataFrame, rules: Sequence[RowRule], key_results: Sequence[tuple[str, str, DataFrame]] = ()) -> DataFrame:
    """One result row per check: check_name, severity, failures, status.

    All row rules are counted in one aggregate pass (``count_if``) and then
    unpivoted; each key check contributes a count of its violation rows.
    """
    counts = df.agg(*[F.count_if(F.coalesce(r.violates, F.lit(False))).alias(f"c{i}") for i, r in enumerate(rules)])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(r.name).alias("check_name"), F.lit(r.severity).alias("severity"),
                 F.col(f"c{i}").cast("bigint").alias("failures"))
        for i, r in enumerate(rules)
    ])).alias("r")).select("r.*")
    for name, severity, violations in key_results:
        one = violations.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
            F.lit(name).alias("check_name"), F.lit(severity).alias("severity"), "failures")
        stacked = stacked.unionByName(one)
    return stacked.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def freshness_status(age_hours: Column, warn_hours: float, error_hours: float,
                     ok: str, warn: str, error: str) -> Column:
    """Status from an age: error above ``error_hours``, warn above ``warn_hours``; NULL age is error."""
    return (F.when(age_hours.isNull(), error).when(age_hours > error_hours, error)
            .when(age_hours > warn_hours, warn).otherwise(ok))


def age_hours(newest: Column, as_of: datetime) -> Column:
    """Hours between an instant and ``as_of`` (microsecond precision)."""
    return (F.unix_micros(ts_lit(as_of)) - F.unix_micros(newest)) / F.lit(3_600_000_000.0)


# Result buckets of build results, matched on the lower-cased status.
PASS_STATUSES = ["pass", "success"]
WARN_STATUSES = ["warn"]
ERROR_STATUSES = ["error", "fail"]


def health_summary(results: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Count results per group into PASS, WARN, ERROR and SKIP (anything else, NULL included)."""
    s = F.lower(F.col("status"))
    is_pass, is_warn, is_error = s.isin(PASS_STATUSES), s.isin(WARN_STATUSES), s.isin(ERROR_STATUSES)
    known = F.coalesce(is_pass | is_warn | is_error, F.lit(False))
    return results.groupBy(*by).agg(
        F.count_if(F.coalesce(is_pass, F.lit(False))).alias("pass_count"),
        F.count_if(F.coalesce(is_warn, F.lit(False))).alias("warn_count"),
        F.count_if(F.coalesce(is_error, F.lit(False))).alias("error_count"),
        F.count_if(~known).alias("skip_count"),
    )


def failing_results(results: DataFrame, alerts: DataFrame) -> DataFrame:
    """Warn, error and fail results with short test name, upper-cased status and matching alert.

    The alert manifest is reduced to one alert per test name and joined by
    that name; results without an alert get 'n/a'.
    """
    s = F.lower(F.col("status"))
    failing = results.where(s.isin(WARN_STATUSES + ERROR_STATUSES)).select(
        "run_id", "seq",
        F.substring_index("unique_id", ".", -1).alias("test_name"),
        F.upper("status").alias("status"),
        F.regexp_replace("message", r"(?U)^\s+|\s+\z", "").alias("message"),
    )
    by_test = (alerts.where(F.col("test").isNotNull())
               .groupBy(F.col("test").alias("test_name")).agg(F.min("name").alias("alert_name")))
    return (failing.join(by_test, on="test_name", how="left")
            .select("run_id", "seq", "test_name", "status", "message",
                    F.coalesce("alert_name", F.lit("n/a")).alias("alert_name")))
