"""Named models: later layers read earlier ones by name, not by path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def publish_view(df: DataFrame, name: str) -> None:
    """Publish a model as a session view; nothing is stored, filters reach its sources."""
    df.createOrReplaceTempView(name)


def read_model(spark: SparkSession, name: str) -> DataFrame:
    """Read a published view or catalog table by name."""
    return spark.table(name)
