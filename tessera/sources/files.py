"""Readers and writers of files: declared-schema scans, seeds and chunked writes."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def source_path(data_dir: str, table: str) -> str:
    """Location of a raw source table: ``<data_dir>/<table>.parquet`` (file or folder)."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def parquet_source_scan(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Read the Parquet files of a source location with a declared schema.

    Only files directly inside the location are read (Spark does not descend
    into plain subfolders); files whose columns cannot be read as the
    declared types fail the job.  Filters and projections applied later are
    pushed into this scan.
    """
    return spark.read.schema(schema).option("pathGlobFilter", "*.parquet").parquet(location)


def read_source(spark: SparkSession, data_dir: str, table: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one raw source table, with its declared schema when given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(source_path(data_dir, table))


def stored_schema(spark: SparkSession, location: str) -> T.StructType:
    """The schema stored in a source's Parquet footers (no data is read)."""
    return spark.read.parquet(location).schema


def write_csv_seed(df: DataFrame, location: str) -> None:
    """Write a seed as UTF-8 CSV with a header, keeping leading and trailing spaces."""
    (df.coalesce(1).write.mode("errorifexists")
     .option("header", True).option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("quoteAll", True)
     .csv(location))


def read_csv_seed(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Read a UTF-8 CSV seed with a header and a declared schema; text is kept exactly."""
    return (spark.read.schema(schema)
            .option("header", True).option("encoding", "UTF-8").option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST")
            .csv(location))


def write_chunked_parquet(df: DataFrame, location: str, rows_per_file: int) -> bool:
    """Write ``df`` as Parquet files of at most ``rows_per_file`` rows.

    An empty input writes nothing (Spark would otherwise leave one empty
    file).  Returns whether anything was written.
    """
    if df.isEmpty():
        return False
    df.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file).parquet(location)
    return True


def file_row_counts(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """One row per data file under ``location``: file name and row count."""
    try:
        df = spark.read.schema(schema).parquet(location)
    except AnalysisException:
        return spark.createDataFrame([], "file string, row_count bigint")
    return df.groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
