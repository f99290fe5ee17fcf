"""Product jobs: the seed dimension, the feature table and price statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schemas
from tessera.functions import features as ft
from tessera.operators import quality as q
from tessera.operators.metrics import approx_quantiles, distinct_values, latest_month, price_stats
from tessera.operators.ordering import percent_rank_global, weighted_rank_before
from tessera.session import new_work_dir, use_utc
from tessera.sources.files import read_csv_seed, read_source, write_csv_seed
from tessera.sources.tables import replace_table

PRODUCTS = "produtos"
SEED = "dim_produto"
PRICE = "preco_unitario"
FEATURE_TABLE = "gold_dim_produto_features"
# Bounds and category used by the scalar-function queries.
NORMALIZE_BOUNDS = (50.0, 250.0)
FLAG_CATEGORY = " Pet Shop "
# Quantiles reported for the price distribution.
PRICE_QUANTILES = [0.25, 0.5, 0.75, 0.9, 0.99]


def raw_products(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_source(spark, data_dir, PRODUCTS, schemas.RAW_PRODUCTS)


class _Stats:
    """Whole-table price statistics, fetched once as three scalars."""

    def __init__(self, products: DataFrame):
        row = products.agg(F.min(PRICE).alias("lo"), F.max(PRICE).alias("hi"), F.avg(PRICE).alias("mean")).first()
        self.lo, self.hi, self.mean = row.lo, row.hi, row.mean


def min_max_normalized(products: DataFrame, stats: _Stats) -> F.Column:
    """(price - min) / (max - min) over the whole table, 4 places; equal bounds give 0.5."""
    p = F.col(PRICE)
    if stats.lo is None:
        return F.lit(None).cast("double")
    if stats.hi == stats.lo:
        return F.when(p.isNotNull(), F.lit(0.5))
    return F.round((p - F.lit(stats.lo)) / F.lit(stats.hi - stats.lo), 4)


def above_average(stats: _Stats) -> F.Column:
    p = F.col(PRICE)
    if stats.mean is None:
        return F.lit(0)
    return F.when(p > F.lit(stats.mean), F.lit(1)).otherwise(F.lit(0))


def one_hot(products: DataFrame, column: str = "categoria") -> DataFrame:
    """Add the one-hot vector of ``column`` in short form: feature, position and size.

    ``feature`` names the row's only flag that is 1, ``position`` is its place
    among all names in code point order and ``size`` their number.  Values that
    differ only in case, or in a space for a dash, share a feature; NULL and empty
    values have none.  The list of names stays on the cluster, so it has no limit.
    """
    name = F.concat(F.lit("is_"), F.translate(F.lower(column), " -", "__"))
    named = products.withColumn("feature", F.when(F.col(column) != "", name))
    names = named.select("feature").where("feature IS NOT NULL").distinct().withColumn("_one", F.lit(1))
    places = weighted_rank_before(names, ["feature"], "_one").select("feature", F.col("before").cast("int").alias("position"))
    size = places.count()
    return named.join(places, "feature", "left").select(*products.columns, "feature", "position", F.lit(size).alias("size"))


def engineer_features(products: DataFrame) -> DataFrame:
    """Add the feature columns in one projection after one statistics pass."""
    stats = _Stats(products)
    features = {
        "price_bucket": ft.job_price_bucket(PRICE),
        "price_normalized": min_max_normalized(products, stats),
        "above_avg_price": above_average(stats),
        "has_fabricante": ft.presence_flag("fabricante"),
        "nome_length": ft.name_length("nome_produto"),
        "sku_numeric_suffix": ft.sku_suffix("sku_produto"),
    }
    return one_hot(products.withColumns(features)).withColumnsRenamed(
        {"feature": "category_feature", "position": "category_position", "size": "category_count"})


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature job: read products, add features, replace the gold feature table."""
    products = raw_products(spark, data_dir)
    replace_table(spark, FEATURE_TABLE, engineer_features(products), new_work_dir(spark, "features"))
    return spark.table(FEATURE_TABLE)


# ---------------------------------------------------------------- jobs


def feature_price_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_products(spark, data_dir).select("produto_id", ft.job_price_bucket(PRICE).alias("price_bucket"))


def feature_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    products = raw_products(spark, data_dir)
    return products.select("produto_id", min_max_normalized(products, _Stats(products)).alias("price_normalized"))


def feature_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-hot vector of each product's category, over all categories."""
    return one_hot(raw_products(spark, data_dir)).select("produto_id", "feature", "position", "size")


def feature_presence_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_products(spark, data_dir).select("produto_id", ft.presence_flag("fabricante").alias("has_fabricante"))


def feature_name_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_products(spark, data_dir).select("produto_id", ft.name_length("nome_produto").alias("nome_length"))


def feature_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    products = raw_products(spark, data_dir)
    return products.select("produto_id", above_average(_Stats(products)).alias("above_avg_price"))


def feature_sku_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_products(spark, data_dir).select("produto_id", ft.sku_suffix("sku_produto").alias("sku_numeric_suffix"))


def feature_price_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent rank of each product's price in the whole register."""
    products = raw_products(spark, data_dir).select("produto_id", PRICE)
    return percent_rank_global(products, PRICE, "price_pct_rank").select("produto_id", "price_pct_rank")


def udf_price_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_products(spark, data_dir).select("produto_id", ft.fn_price_bucket(PRICE).alias("bucket"))


def udf_normalize_price(spark: SparkSession, data_dir: str) -> DataFrame:
    lo, hi = NORMALIZE_BOUNDS
    return raw_products(spark, data_dir).select("produto_id", ft.fn_normalize_price(PRICE, lo, hi).alias("normalized"))


def udf_category_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_products(spark, data_dir).select(
        "produto_id", ft.fn_category_flag("categoria", FLAG_CATEGORY).alias("flag"))


def udf_sku_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_products(spark, data_dir).select("produto_id", ft.sku_suffix("sku_produto").alias("suffix"))


def udf_name_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_products(spark, data_dir).select(
        "produto_id", ft.fn_name_complexity("nome_produto").alias("complexity"))


def udf_sql_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the five SQL functions (twice, to show replacement) and query them."""
    products = raw_products(spark, data_dir)
    ft.register_sql_functions(spark)
    ft.register_sql_functions(spark)
    products.createOrReplaceTempView("produtos")
    lo, hi = NORMALIZE_BOUNDS
    return spark.sql(f"""
        SELECT produto_id,
               PRICE_BUCKET(preco_unitario) AS price_bucket,
               NORMALIZE_PRICE(preco_unitario, {lo}D, {hi}D) AS normalized,
               CATEGORY_FLAG(categoria, '{FLAG_CATEGORY}') AS cat_flag,
               SKU_NUMERIC_SUFFIX(sku_produto) AS sku_suffix,
               NAME_COMPLEXITY(nome_produto) AS name_complexity
        FROM produtos
    """)


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stored category values with their product counts."""
    return distinct_values(raw_products(spark, data_dir), "categoria", "products")


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_quantiles(raw_products(spark, data_dir), PRICE, PRICE_QUANTILES)


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price min, max, mean and product count, with the latest month of the gold table."""
    from tessera.plans.orders import raw_orders, silver_rows
    from tessera.operators.metrics import monthly_revenue
    from tessera.operators.staging import stage_orders
    from tessera.session import DATA_NOW

    stats = price_stats(raw_products(spark, data_dir)).collect()[0]
    gold = monthly_revenue(silver_rows(stage_orders(raw_orders(spark, data_dir), DATA_NOW), DATA_NOW), DATA_NOW)
    latest = latest_month(gold).first()[0]
    return spark.createDataFrame(
        [(stats.min_price, stats.max_price, stats.avg_price, stats.rows, latest)],
        "min_price double, max_price double, avg_price double, rows bigint, max_ano_mes string",
    )


def seed_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_source(spark, data_dir, SEED).select(
        [F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.PRODUCT_SEED.fields])


def publish_seed(seed: DataFrame) -> DataFrame:
    """Publish the product seed by name; a NULL or repeated key fails the job and publishes nothing."""
    spark = seed.sparkSession
    rules = [q.RowRule(f"not_null_{c}", F.col(c).isNull()) for c in ("id", "produto_id")]
    keys = [(f"unique_{c}", "error", q.check_unique(seed, c)) for c in ("id", "produto_id")]
    failed = [r for r in q.suite_results(seed, rules, keys).collect() if r.status != "pass"]
    if failed:
        raise ValueError("product seed failed its key tests: " + ", ".join(r.check_name for r in failed))
    replace_table(spark, SEED, seed, new_work_dir(spark, "seed"))
    return spark.table(SEED)


def product_seed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product seed, test its keys and publish it by name."""
    return publish_seed(seed_dimension(spark, data_dir))


def csv_seed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seed as UTF-8 CSV with a header and load it back with its declared schema."""
    location = f"{new_work_dir(spark, 'seed-csv')}/dim_produto"
    write_csv_seed(seed_dimension(spark, data_dir), location)
    return read_csv_seed(spark, location, schemas.PRODUCT_SEED)


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the gold feature table with the product rows and report the count written."""
    rows = replace_table(spark, FEATURE_TABLE, raw_products(spark, data_dir), new_work_dir(spark, "overwrite"))
    return spark.createDataFrame([(FEATURE_TABLE, rows)], "table_name string, rows_written bigint")


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statements over the raw tables that state what the product jobs return.

DISTINCT_KEYS_SQL = "SELECT categoria, count(*) AS products FROM produtos GROUP BY 1"

_BUCKET = """CASE WHEN preco_unitario < 50 THEN 'LOW' WHEN preco_unitario < 200 THEN 'MEDIUM'
                  WHEN preco_unitario < 500 THEN 'HIGH' ELSE 'PREMIUM' END"""

FEATURE_PRICE_BUCKET_SQL = f"SELECT produto_id, {_BUCKET} AS price_bucket FROM produtos"

UDF_PRICE_BUCKET_SQL = f"""
SELECT produto_id, CASE WHEN preco_unitario IS NULL THEN 'UNKNOWN' ELSE {_BUCKET} END AS bucket FROM produtos
"""

FEATURE_PRESENCE_FLAG_SQL = """
SELECT produto_id, CASE WHEN fabricante IS NOT NULL AND trim(fabricante, ' ') <> '' THEN 1 ELSE 0 END AS has_fabricante
FROM produtos
"""

FEATURE_NAME_LENGTH_SQL = "SELECT produto_id, CAST(length(nome_produto) AS INTEGER) AS nome_length FROM produtos"

FEATURE_ABOVE_AVERAGE_SQL = """
SELECT produto_id, CASE WHEN preco_unitario > (SELECT avg(preco_unitario) FROM produtos) THEN 1 ELSE 0 END
       AS above_avg_price
FROM produtos
"""

FEATURE_SKU_SUFFIX_SQL = """
SELECT produto_id, TRY_CAST(regexp_extract(sku_produto, '([0-9]+)$', 1) AS INTEGER) AS sku_numeric_suffix
FROM produtos
"""
