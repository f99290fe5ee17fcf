"""Replace CPFs by tokens, so that people can be joined and counted without anyone seeing a CPF.

Tokens are random and tell nothing about the CPF.  A vault keeps which token stands for which
CPF; it belongs in a place of its own, which readers of the tokenised tables cannot open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.privacy import CPF_MASK_PREFIX, cpf_digits
from tessera.plans.customers import CUSTOMERS, raw_customers
from tessera.plans.events import MESSAGES, raw_messages
from tessera.session import DATA_NOW, new_work_dir
from tessera.sources.tables import PartitionedTable, cut_lineage
from tessera.schemas import S, struct
from tessera.streaming.events import mask_payload_cpf, payload_columns
from tessera.streaming.messages import parse_messages

VAULT = struct(("cpf", S), ("token", S))
_CPF_TEXT = r'("cpf"\s*:\s*")(?:[^"\\]|\\.)*+"'
_CUT_CPF = r'("cpf"\s*:\s*)(?:"(?:[^"\\]|\\.)*+\\?|[^"\s,}\]][^,}\]]*+)\z'


def vault_table(path: str) -> PartitionedTable:
    """The vault, in 256 parts by a hash of the CPF."""
    return PartitionedTable(path, VAULT, "part", derive=lambda: F.hex(F.pmod(F.xxhash64("cpf"), F.lit(256))))


def add_to_vault(cpfs: DataFrame, vault: PartitionedTable) -> None:
    """Give each new value of ``cpfs`` (cpf) a random token; known ones keep theirs."""
    known = vault.read(cpfs.sparkSession)
    new = cpfs.where(F.col("cpf").isNotNull()).distinct().join(known, "cpf", "left_anti")
    # a token is drawn once and stored before anything uses it
    vault.merge(new.select("cpf", F.uuid().alias("token")), ["cpf"])


def tokenized_body(body: Column, token: Column) -> Column:
    """A message's JSON with ``token`` in place of its CPF, or the static mask where it has no token."""
    hidden = F.regexp_replace(mask_payload_cpf(body), _CUT_CPF, f'$1"{CPF_MASK_PREFIX}')
    return F.when(token.isNull(), hidden).otherwise(F.regexp_replace(body, F.lit(_CPF_TEXT), F.concat(F.lit("$1"), token, F.lit('"'))))


def tokenize(customers: DataFrame, messages: DataFrame, vault: PartitionedTable, location: str) -> DataFrame:
    """Write both tables to ``location`` with tokens in place of CPFs; returns the token of each record.

    Separators do not tell CPFs apart.  ``ocorrencias`` counts the records with the same token.
    """
    spark = customers.sparkSession
    people = customers.withColumn("_cpf", cpf_digits("cpf"))
    parsed = payload_columns(parse_messages(messages, DATA_NOW)).where(F.col("cliente").isNotNull())
    events = cut_lineage(parsed.select("path", "_file_modified_at", cpf_digits("cliente.cpf").alias("_cpf")))
    counts = cut_lineage(people.select("_cpf").unionByName(events.select("_cpf")).where(F.col("_cpf").isNotNull())
                         .groupBy("_cpf").agg(F.count(F.lit(1)).alias("ocorrencias")))
    add_to_vault(counts.select(F.col("_cpf").alias("cpf")), vault)
    tokens = cut_lineage(counts.join(vault.read(spark).withColumnRenamed("cpf", "_cpf"), "_cpf"))
    people = people.join(tokens, "_cpf", "left")
    people.withColumn("cpf", F.col("token")).select(*customers.columns).write.parquet(f"{location}/{CUSTOMERS}.parquet")
    events = cut_lineage(events.join(tokens, "_cpf", "left").drop("_cpf"))
    (messages.join(events.select("path", "token"), "path", "left").withColumn("body", tokenized_body(F.col("body"), F.col("token")))
     .select(*messages.columns).write.parquet(f"{location}/{MESSAGES}.parquet"))

    def records(rows: DataFrame, table: str, key: str, stored_at: str) -> DataFrame:
        return rows.select(F.lit(table).alias("source_table"), F.col(key).alias("record_id"), F.col(stored_at).alias("stored_at"),
                           "token", "ocorrencias")

    return records(people, CUSTOMERS, "cliente_id", "_extracted_at").unionByName(
        records(events, MESSAGES, "path", "_file_modified_at"))


def cpf_tokenization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer register and the event log with tokens in place of CPFs; the token of each record."""
    vault = vault_table(f"{new_work_dir(spark, 'vault')}/cpf")
    return tokenize(raw_customers(spark, data_dir), raw_messages(spark, data_dir), vault, new_work_dir(spark, "tokenized"))
