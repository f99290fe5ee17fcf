"""Customer jobs: staging with masked CPF, type-2 history, privacy views."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schemas
from tessera.functions.columns import ts_lit
from tessera.functions.privacy import CPF_MASK_PREFIX, mask_by_role, mask_static, with_cpf_check
from tessera.operators import quality as q
from tessera.operators.history import HistoryTable, VersionColumns, extract_runs, snapshot_run
from tessera.operators.staging import stage_customers
from tessera.session import DATA_NOW, new_work_dir, use_utc
from tessera.sources.files import read_source, source_path
from tessera.sources.tables import register_external

CUSTOMERS = "clientes_cadastro"
CHECK_COLS = ["nome", "cpf", "email"]
HISTORY_VALUES = ["nome", "cpf", "email", "data_cadastro"]


def raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_source(spark, data_dir, CUSTOMERS, schemas.RAW_CUSTOMERS)


def customer_history(spark: SparkSession, raw: DataFrame, path: str, cols: VersionColumns,
                     masked: bool, hard_deletes: bool) -> HistoryTable:
    """Build the history extract by extract, in date order, writing after each one."""
    types = {f.name: f.dataType for f in schemas.RAW_CUSTOMERS.fields}
    history = HistoryTable(path, "cliente_id", HISTORY_VALUES, types, cols)
    for day, run_time in extract_runs(raw, "_extracted_at"):
        start = ts_lit(run_time.replace(hour=0, minute=0, second=0, microsecond=0))
        end = ts_lit(run_time.replace(hour=0, minute=0, second=0, microsecond=0) + timedelta(days=1))
        extract = raw.where((F.col("_extracted_at") >= start) & (F.col("_extracted_at") < end))
        if masked:
            extract = stage_customers(extract, run_time)
        snapshot_run(history, extract.select("cliente_id", *HISTORY_VALUES), CHECK_COLS, run_time, hard_deletes)
    return history


def customer_history_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 customer history with masked CPF; versions close on change or disappearance."""
    raw = raw_customers(spark, data_dir)
    path = f"{new_work_dir(spark, 'snapshot')}/slv_clientes_snapshot"
    return customer_history(spark, raw, path, VersionColumns.prefixed("dbt_"), masked=True,
                            hard_deletes=True).read(spark)


def scd2_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of raw customer values by checked columns (keys that vanish stay open)."""
    raw = raw_customers(spark, data_dir)
    path = f"{new_work_dir(spark, 'scd2')}/history"
    return customer_history(spark, raw, path, VersionColumns(), masked=False, hard_deletes=False).read(spark)


def scd2_hard_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history that also closes keys missing from an extract and reopens returning ones."""
    raw = raw_customers(spark, data_dir)
    path = f"{new_work_dir(spark, 'scd2-deletes')}/history"
    return customer_history(spark, raw, path, VersionColumns(), masked=False, hard_deletes=True).read(spark)


def stage_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_customers(raw_customers(spark, data_dir), DATA_NOW)


def mask_static_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_customers(spark, data_dir)
    return raw.select("cliente_id", "_extracted_at", mask_static("cpf").alias("cpf"))


def mask_by_role_job(spark: SparkSession, data_dir: str, role: str = "ANALYST") -> DataFrame:
    raw = raw_customers(spark, data_dir)
    return raw.select("cliente_id", "_extracted_at", mask_by_role("cpf", role).alias("cpf"))


def cpf_check_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected check digits of each stored CPF and whether it is valid."""
    raw = raw_customers(spark, data_dir)
    return with_cpf_check(raw.select("cliente_id", "_extracted_at", "cpf"), "cpf")


def check_masked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged customers whose non-NULL CPF lacks the mask prefix."""
    staged = stage_customers_job(spark, data_dir)
    return q.check_prefix(staged, "cpf", CPF_MASK_PREFIX, ["cliente_id", "_extracted_at"])


# The customer extract columns exposed by the external table.
EXTERNAL_COLUMNS = schemas.struct(
    ("cliente_id", schemas.S), ("email", schemas.S), ("data_cadastro", schemas.D),
)


def external_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """An external table over the customer extracts, exposing three typed columns in place."""
    use_utc(spark)
    return register_external(spark, "ext_clientes_cadastro", source_path(data_dir, CUSTOMERS),
                             EXTERNAL_COLUMNS)


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statements over the raw tables that state what the privacy jobs return.

MASK_STATIC_SQL = """
SELECT cliente_id, _extracted_at, '***.***.***-' || right(cpf, 2) AS cpf FROM clientes_cadastro
"""

MASK_BY_ROLE_SQL = """
SELECT cliente_id, _extracted_at, regexp_replace(cpf, '[0-9]', '*', 'g') AS cpf FROM clientes_cadastro
"""

STAGE_CUSTOMERS_SQL = """
SELECT cliente_id, nome, '***.***.***-' || right(cpf, 2) AS cpf, email, data_cadastro, _extracted_at,
       TIMESTAMPTZ '2026-07-01 06:00:00+00' AS _ingested_at
FROM clientes_cadastro
"""
