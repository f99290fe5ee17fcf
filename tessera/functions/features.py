"""Product feature rules and the five scalar feature functions.

Two families exist on purpose.  The feature job's rules (``job_*``) follow
the batch feature table: a missing price falls in the top bucket and the
raw name length is used.  The scalar functions (``fn_*``) are the SQL
functions analysts call: a missing price is UNKNOWN, white space is
stripped before comparing or measuring, and fixed bounds scale a price.
All are native column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.columns import col_, strip_unicode

# Price buckets: upper bounds (exclusive) and names, in ascending order.
PRICE_BUCKETS = [(50.0, "LOW"), (200.0, "MEDIUM"), (500.0, "HIGH")]
TOP_BUCKET = "PREMIUM"
UNKNOWN_BUCKET = "UNKNOWN"


def _bucket(price: Column) -> Column:
    expr = None
    for bound, name in PRICE_BUCKETS:
        expr = F.when(price < bound, name) if expr is None else expr.when(price < bound, name)
    return expr.otherwise(TOP_BUCKET)


def job_price_bucket(c: str | Column) -> Column:
    """Feature-job bucket: LOW < 50 <= MEDIUM < 200 <= HIGH < 500 <= PREMIUM; NULL is PREMIUM."""
    return _bucket(col_(c))


def fn_price_bucket(c: str | Column) -> Column:
    """Scalar bucket: as the job rule, but a NULL price is UNKNOWN."""
    price = col_(c)
    return F.when(price.isNull(), UNKNOWN_BUCKET).otherwise(_bucket(price))


def round_half_even(x: Column, places: int) -> Column:
    """Round a double to ``places`` decimals, ties to even, on its exact binary value.

    ``x * 10**places`` is computed together with its exact rounding error
    (Dekker's error-free product, splitting x into two 26-bit halves), so a
    value that only prints like a tie is rounded by where it really lies.
    """
    scale = float(10 ** places)
    y = x * F.lit(scale)
    c = x * F.lit(134217729.0)
    hi = c - (c - x)
    lo = x - hi
    err = (hi * F.lit(scale) - y) + lo * F.lit(scale)
    k = F.floor(y)
    frac = y - k
    up = (frac > 0.5) | ((frac == 0.5) & ((err > 0) | ((err == 0) & (k % 2 != 0))))
    rounded = F.when(up, k + 1).otherwise(k).cast("double") / F.lit(scale)
    return F.when(F.abs(y) >= F.lit(2.0 ** 52), x).otherwise(rounded)


def fn_normalize_price(price: str | Column, lo: str | Column | float, hi: str | Column | float) -> Column:
    """(price - lo) / (hi - lo) to 4 places, ties to even; not clamped.

    Any NULL argument gives NULL; equal bounds give 0.5.
    """
    p = col_(price)
    lo_c = F.lit(lo) if isinstance(lo, (int, float)) else col_(lo)
    hi_c = F.lit(hi) if isinstance(hi, (int, float)) else col_(hi)
    lo_c, hi_c = lo_c.cast("double"), hi_c.cast("double")
    scaled = round_half_even((p - lo_c) / (hi_c - lo_c), 4)
    return (
        F.when(p.isNull() | lo_c.isNull() | hi_c.isNull(), F.lit(None).cast("double"))
        .when(hi_c == lo_c, F.lit(0.5))
        .otherwise(scaled)
    )


def fn_category_flag(category: str | Column, target: str | Column) -> Column:
    """1 if equal after stripping white space and lower-casing both; NULL or empty gives 0.

    ``target`` is a literal text unless a Column is given.
    """
    cat = col_(category)
    tgt = target if isinstance(target, Column) else F.lit(target)
    return F.when(
        cat.isNotNull() & tgt.isNotNull() & (cat != "")
        & (F.lower(strip_unicode(cat)) == F.lower(strip_unicode(tgt))),
        F.lit(1),
    ).otherwise(F.lit(0))


def sku_suffix(c: str | Column) -> Column:
    """Trailing ASCII digits as an int; NULL if none, NULL input, or above the int range."""
    digits = F.regexp_extract(col_(c), r"([0-9]+)\z", 1)
    return digits.try_cast("int")


def fn_name_complexity(c: str | Column) -> Column:
    """Length after stripping Unicode white space; NULL or empty gives 0."""
    return F.coalesce(F.length(strip_unicode(col_(c))), F.lit(0))


def presence_flag(c: str | Column) -> Column:
    """1 if not NULL and not empty after removing leading and trailing spaces."""
    value = col_(c)
    return F.when(value.isNotNull() & (F.trim(value) != ""), F.lit(1)).otherwise(F.lit(0))


def name_length(c: str | Column) -> Column:
    """Number of characters of the raw value, spaces included; NULL stays NULL."""
    return F.length(col_(c))


# SQL definitions of the five scalar functions, registered per session.
SQL_FUNCTIONS = {
    "PRICE_BUCKET": (
        "p DOUBLE", "STRING",
        "CASE WHEN p IS NULL THEN 'UNKNOWN' WHEN p < 50 THEN 'LOW' WHEN p < 200 THEN 'MEDIUM' "
        "WHEN p < 500 THEN 'HIGH' ELSE 'PREMIUM' END",
    ),
    "NORMALIZE_PRICE": (
        "p DOUBLE, lo DOUBLE, hi DOUBLE", "DOUBLE",
        "CASE WHEN p IS NULL OR lo IS NULL OR hi IS NULL THEN CAST(NULL AS DOUBLE) "
        "WHEN hi = lo THEN 0.5D ELSE {rounded} END",
    ),
    "CATEGORY_FLAG": (
        "category STRING, target STRING", "INT",
        "CASE WHEN category IS NULL OR target IS NULL OR category = '' THEN 0 "
        "WHEN lower(regexp_replace(category, '(?U)^\\\\s+|\\\\s+\\\\z', '')) = "
        "lower(regexp_replace(target, '(?U)^\\\\s+|\\\\s+\\\\z', '')) THEN 1 ELSE 0 END",
    ),
    "SKU_NUMERIC_SUFFIX": (
        "sku STRING", "INT",
        "try_cast(regexp_extract(sku, '([0-9]+)\\\\z', 1) AS INT)",
    ),
    "NAME_COMPLEXITY": (
        "name STRING", "INT",
        "coalesce(length(regexp_replace(name, '(?U)^\\\\s+|\\\\s+\\\\z', '')), 0)",
    ),
}


def _rounded_sql(x: str) -> str:
    # SQL form of round_half_even(x, 4)
    y = f"(({x}) * 10000D)"
    c = f"(({x}) * 134217729D)"
    hi = f"({c} - ({c} - ({x})))"
    lo = f"(({x}) - {hi})"
    err = f"(({hi} * 10000D - {y}) + {lo} * 10000D)"
    k = f"floor({y})"
    frac = f"({y} - {k})"
    up = f"({frac} > 0.5D OR ({frac} = 0.5D AND ({err} > 0D OR ({err} = 0D AND {k} % 2 != 0))))"
    return (
        f"CASE WHEN abs({y}) >= 4503599627370496D THEN ({x}) "
        f"ELSE CAST(CASE WHEN {up} THEN {k} + 1 ELSE {k} END AS DOUBLE) / 10000D END"
    )


def register_sql_functions(spark) -> dict[str, str]:
    """Create (or replace) the five scalar functions as session SQL functions.

    The bodies are SQL expressions, so calls are inlined into the query plan
    and run in the JVM.  Returns the name -> signature map.
    """
    registered = {}
    for name, (params, returns, body) in SQL_FUNCTIONS.items():
        if "{rounded}" in body:
            body = body.format(rounded=_rounded_sql("(p - lo) / (hi - lo)"))
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}"
        )
        registered[name] = f"{name}({params}) -> {returns}"
    return registered
