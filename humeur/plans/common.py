"""Shared loading for the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from humeur.functions.lexicon import Lexicon
from humeur.operators.subjects import Subject, load_subjects
from humeur.sources.tables import read_table


def tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tweets")


def posts(spark: SparkSession, tables_dir: str, *columns, text_required: bool = False) -> DataFrame:
    """Columns of ``tweets`` ready for per-row text work: projected (so only those columns
    are read), and optionally restricted to non-null text (pushed to the scan)."""
    df = tweets(spark, tables_dir).select(*columns)
    if text_required:
        df = df.where(F.col("text").isNotNull())
    return df


def lexicon(spark: SparkSession, tables_dir: str) -> Lexicon:
    return Lexicon.load(read_table(spark, tables_dir, "lexicon"))


def subjects(spark: SparkSession, tables_dir: str) -> list[Subject]:
    return load_subjects(read_table(spark, tables_dir, "tracked_subjects"))
