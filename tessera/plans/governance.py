"""Governance jobs: entity resolution, quality scores, anomaly detection and PII detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera import schemas
from tessera.functions.privacy import cpf_digits
from tessera.operators import quality as q
from tessera.operators.entity import resolve_entities
from tessera.operators.staging import stage_orders
from tessera.plans import orders as o
from tessera.plans.customers import CUSTOMERS, raw_customers
from tessera.plans.event_feeds import register_id
from tessera.plans.events import MESSAGES, parsed_messages
from tessera.session import DATA_NOW, new_work_dir, use_utc
from tessera.sources.files import source_path
from tessera.sources.tables import cut_lineage
from tessera.streaming.events import payload_columns

# Quality targets per layer: minimum share for each dimension, and the
# maximum freshness lag in hours for timeliness.
QUALITY_TARGETS = {
    "bronze": {"accuracy": 0.90, "completeness": 0.99, "consistency": 0.85, "timeliness_hours": 1,
               "validity": 0.99, "uniqueness": 0.95},
    "silver": {"accuracy": 0.95, "completeness": 0.95, "consistency": 0.95, "timeliness_hours": 4,
               "validity": 0.99, "uniqueness": 0.99},
    "gold": {"accuracy": 0.98, "completeness": 0.98, "consistency": 0.98, "timeliness_hours": 24,
             "validity": 0.995, "uniqueness": 0.999},
}
DIMENSIONS = ["accuracy", "completeness", "consistency", "timeliness", "validity", "uniqueness"]
ANOMALY_Z = 3.0
ANOMALY_MIN_HISTORY = 3


def customer_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids sharing a normalised e-mail or an 11-digit CPF, grouped transitively."""
    raw = raw_customers(spark, data_dir)
    email = F.lower(F.trim("email"))
    digits = cpf_digits("cpf")
    links = raw.select(
        "cliente_id",
        F.explode(F.array(
            F.when(email.isNotNull() & (email != ""), F.concat(F.lit("e:"), email)),
            F.when(digits.rlike(r"^[0-9]{11}\z"), F.concat(F.lit("c:"), digits)),
        )).alias("link"),
    )
    return resolve_entities(links.where(F.col("cliente_id").isNotNull()), "cliente_id", "link")


def _ratio(num, den) -> F.Column:
    return F.when(den > 0, num / den).otherwise(F.lit(1.0))


def _scores(layer: str, metrics: DataFrame) -> DataFrame:
    targets = QUALITY_TARGETS[layer]
    rows = []
    for dim in DIMENSIONS:
        target = targets["timeliness_hours"] if dim == "timeliness" else targets[dim]
        rows.append(F.struct(F.lit(layer).alias("layer"), F.lit(dim).alias("dimension"),
                             F.col(dim).cast("double").alias("score"), F.lit(float(target)).alias("target")))
    out = metrics.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    meets = F.when(F.col("dimension") == "timeliness", F.col("score") <= F.col("target")) \
        .otherwise(F.col("score") >= F.col("target"))
    return out.withColumn("meets_target", F.coalesce(meets, F.lit(False)))


def data_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores per layer for the six quality dimensions against the layer targets.

    Shares are computed in one aggregate pass per layer; timeliness is the
    lag in hours between the newest load feeding the layer and the run time.
    """
    raw = o.raw_orders(spark, data_dir)
    staged = stage_orders(raw, DATA_NOW)
    customers = raw_customers(spark, data_dir)
    known = customers.select("cliente_id").distinct().withColumn("_known", F.lit(True))
    lag_hours = q.age_hours(F.max("_loaded_at"), DATA_NOW)
    v = F.col("valor_total")
    required = ["pedido_id", "cliente_id", "data_pedido", "valor_total", "status"]
    raw_v = F.col("raw_valor_total")
    # staged columns plus the raw amount, to tell amounts with more than two decimals
    with_raw = raw.select(*[c for c in raw.columns if c not in ("valor_total", "status")],
                          F.col("valor_total").alias("raw_valor_total"),
                          F.col("valor_total").cast(schemas.MONEY).alias("valor_total"),
                          F.upper(F.trim("status")).alias("status"))
    bronze = with_raw.join(known, on="cliente_id", how="left").agg(
        _ratio(F.count_if((raw_v >= 0) & (raw_v == F.round(raw_v, 2))), F.count(raw_v)).alias("accuracy"),
        (sum(F.count(c) for c in required) / (F.count(F.lit(1)) * len(required))).alias("completeness"),
        _ratio(F.count_if(F.col("_known").isNotNull()), F.count("cliente_id")).alias("consistency"),
        lag_hours.alias("timeliness"),
        _ratio(F.count_if(F.col("status").isin(schemas.ORDER_STATUSES) & ~q.between_violation(v, 0, 10_000_000)),
               F.count(F.lit(1))).alias("validity"),
        _ratio(F.count_distinct("pedido_id"), F.count("pedido_id")).alias("uniqueness"),
    )
    silver = cut_lineage(o.silver_rows(staged, DATA_NOW))  # silver, gold and their reconciliation all read it
    known_sk = customers.select(F.md5("cliente_id").alias("cliente_sk")).distinct().withColumn("_known", F.lit(True))
    silver_required = ["pedido_id", "cliente_sk", "data_pedido", "valor_total", "status"]
    silver_m = silver.join(known_sk, on="cliente_sk", how="left").agg(
        _ratio(F.count_if(v >= 0), F.count(v)).alias("accuracy"),
        (sum(F.count(c) for c in silver_required) / (F.count(F.lit(1)) * len(silver_required))).alias("completeness"),
        _ratio(F.count_if(F.col("_known").isNotNull()), F.count("cliente_sk")).alias("consistency"),
        F.lit(None).cast("double").alias("timeliness"),
        _ratio(F.count_if(F.col("status").isin(schemas.ORDER_STATUSES)), F.count(F.lit(1))).alias("validity"),
        _ratio(F.count_distinct("pedido_id"), F.count("pedido_id")).alias("uniqueness"),
    )
    lag = raw.agg(lag_hours.alias("lag")).first()[0]
    silver_m = silver_m.withColumn("timeliness", F.lit(lag))
    gold = cut_lineage(o.monthly_revenue(silver, DATA_NOW))
    recon = o.reconcile(silver, gold).agg(_ratio(F.count_if("matches"), F.count(F.lit(1))).alias("c")).first()[0]
    grain = F.struct(*o.GOLD_GRAIN)
    gold_m = gold.agg(
        _ratio(F.count_if(F.col("receita_bruta") >= 0), F.count("receita_bruta")).alias("accuracy"),
        (sum(F.count(c) for c in o.GOLD_GRAIN + ["receita_liquida"]) / (F.count(F.lit(1)) * 4)).alias("completeness"),
        F.lit(recon).alias("consistency"),
        F.lit(lag).alias("timeliness"),
        _ratio(F.count_if(F.col("ano_mes").rlike(q.MONTH_PATTERN)), F.count(F.lit(1))).alias("validity"),
        _ratio(F.count_distinct(grain), F.count(F.lit(1))).alias("uniqueness"),
    )
    return _scores("bronze", bronze).unionByName(_scores("silver", silver_m)).unionByName(_scores("gold", gold_m))


def revenue_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue metrics per channel flagged when far from their own history."""
    gold = o.monthly_revenue_job(spark, data_dir)
    monthly = gold.where(F.col("ano_mes").isNotNull()).groupBy("ano_mes", "canal_venda").agg(
        F.sum("receita_bruta").cast("double").alias("receita_bruta"),
        F.sum("receita_liquida").cast("double").alias("receita_liquida"),
        F.sum("qtd_pedidos").cast("double").alias("qtd_pedidos"))
    metrics = ["receita_bruta", "receita_liquida", "qtd_pedidos"]
    long = monthly.select("ano_mes", "canal_venda", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics])).alias("m")) \
        .select("ano_mes", "canal_venda", "m.metric", "m.value")
    return flag_anomalies(long)


def flag_anomalies(series: DataFrame) -> DataFrame:
    """Flag the values of (ano_mes, canal_venda, metric, value) that leave their own history.

    Each (channel, metric) series is compared with the mean and standard
    deviation of its earlier months; with enough history, |z| above the
    threshold is an anomaly, and so is any change after a constant history.
    Series are short (one row per month), so the per-series windows stay
    small whatever the order volume.
    """
    history = Window.partitionBy("canal_venda", "metric").orderBy("ano_mes").rowsBetween(Window.unboundedPreceding, -1)
    stats = series.withColumns({
        "history_months": F.count("value").over(history),
        "history_mean": F.avg("value").over(history),
        "history_std": F.stddev_samp("value").over(history),
    })
    z = F.when(F.col("history_std") > 0, (F.col("value") - F.col("history_mean")) / F.col("history_std"))
    # the mean of equal values can differ from them in its last digits
    jump = (F.col("history_std") == 0) & (F.abs(F.col("value") - F.col("history_mean")) > 1e-9 * F.abs("history_mean"))
    far = F.coalesce(F.abs("z_score") > ANOMALY_Z, F.lit(False)) | F.coalesce(jump, F.lit(False))
    return stats.withColumn("z_score", z).withColumn("is_anomaly", (F.col("history_months") >= ANOMALY_MIN_HISTORY) & far)


# Value patterns of personal data.
CPF_VALUE = r"^[0-9]{3}\.?[0-9]{3}\.?[0-9]{3}-?[0-9]{2}$"
EMAIL_VALUE = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"
PERSON_NAME_VALUE = r"^\p{L}+(?:[ '\-]+\p{L}+){1,5}$"
# Columns named for a person's name; a product's name (nome_produto) is not one.
NAME_COLUMN = r"(^|[._])((nome|name)(_completo|_cliente)?|(full|first|last)_name)$"
PII_SHARE = 0.5


def classify_columns(values: DataFrame) -> DataFrame:
    """Per (table_name, column_name): shares of CPF-, e-mail- and name-like values, and a class."""
    v = F.trim(F.col("value"))
    agg = values.where(F.col("value").isNotNull()).groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("values"),
        F.count_if(v.rlike(CPF_VALUE)).alias("_cpf"),
        F.count_if(v.rlike(EMAIL_VALUE)).alias("_email"),
        F.count_if(v.rlike(PERSON_NAME_VALUE)).alias("_name"))
    share = {k: F.col(f"_{k}") / F.col("values") for k in ("cpf", "email", "name")}
    hinted = F.lower("column_name").rlike(NAME_COLUMN)
    cls = (F.when(share["cpf"] >= PII_SHARE, "cpf").when(share["email"] >= PII_SHARE, "email")
           .when((share["name"] >= PII_SHARE) & hinted, "person_name"))
    return agg.select("table_name", "column_name", "values", share["cpf"].alias("cpf_share"),
                      share["email"].alias("email_share"), share["name"].alias("name_share"),
                      cls.alias("pii_class"), cls.isNotNull().alias("is_pii"))


def pii_column_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify which columns of the customer register and of event payloads hold personal data."""
    customers = raw_customers(spark, data_dir)
    text_cols = [f.name for f in customers.schema.fields if isinstance(f.dataType, schemas.T.StringType)]
    register = customers.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in text_cols])).alias("x")) \
        .select(F.lit("clientes_cadastro").alias("table_name"), "x.column_name", "x.value")
    parsed = parsed_messages(spark, data_dir).where(F.col("payload").isNotNull())
    fields = parsed.select(
        F.concat(F.lit("events."), F.col("topic")).alias("table_name"),
        F.explode(F.try_variant_get(F.col("_m_payload"), "$", "map<string,string>")).alias("field", "value"))
    payload = fields.select("table_name", F.concat(F.lit("payload."), F.col("field")).alias("column_name"), "value")
    return classify_columns(register.unionByName(payload))


SUBJECT = "C0000000007"
_INSTANT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def subject_access_export(spark: SparkSession, data_dir: str, subject: str = SUBJECT) -> DataFrame:
    """Every stored record about one customer, also written as JSON files for the data subject.

    Events count by their payload: its customer number, or without one its order number.
    Values are unmasked, since they are the subject's own.  Exact repeats appear once.
    """
    use_utc(spark)

    def records(rows: DataFrame, table: str, key: str, stored_at: str) -> DataFrame:
        columns = spark.read.parquet(source_path(data_dir, table)).columns
        data = F.to_json(F.struct(*columns), {"ignoreNullFields": "false", "timestampFormat": _INSTANT})
        return rows.select(F.lit(table).alias("source_table"), F.col(key).alias("record_id"),
                           F.col(stored_at).alias("stored_at"), data.alias("data"))

    def own(table: str) -> DataFrame:
        return spark.read.parquet(source_path(data_dir, table)).where(F.col("cliente_id") == subject)

    orders = own(o.ORDERS).select("pedido_id").union(own(o.CORRECTIONS).select("pedido_id")).distinct()
    messages = payload_columns(parsed_messages(spark, data_dir)).withColumns({
        "_customer": F.coalesce("pedido.cliente_id", "cliente.cliente_id"),
        "_order": register_id("P", F.col("pedido.pedido_id"))})
    number = int(subject[1:])
    by_order = messages.where(F.col("_customer").isNull()).join(orders.select(F.col("pedido_id").alias("_order")), "_order", "left_semi")
    found = (records(own(CUSTOMERS), CUSTOMERS, "cliente_id", "_extracted_at")
             .union(records(own(o.ORDERS), o.ORDERS, "pedido_id", "_loaded_at"))
             .union(records(own(o.CORRECTIONS), o.CORRECTIONS, "pedido_id", "_loaded_at"))
             .union(records(messages.where(F.col("_customer") == number), MESSAGES, "path", "_file_modified_at"))
             .union(records(by_order, MESSAGES, "path", "_file_modified_at")).distinct())
    location = f"{new_work_dir(spark, 'subject-access')}/{subject}"
    found.write.option("timestampFormat", _INSTANT).option("ignoreNullFields", "false").json(location)
    return spark.read.schema(found.schema).option("timestampFormat", _INSTANT).json(location)
