"""Load the project's tables from a folder of Parquet files.

Tables are read lazily; every query projects the columns it needs so that Parquet column
pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from humeur.sources.schema import TABLE_SCHEMAS

TABLES = ("tweets", "tweet_feed", "tweet_archive", "lexicon", "model_store", "tracked_subjects")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``<tables_dir>/<name>.parquet``) with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(tables_dir, name))
