"""Turn raw documents into a tokenized training mix, stage by stage.

Each stage takes the documents that the one before kept, and is written and read again, so
a lost executor or a restart repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from humeur.llm.byte_bpe import rank_file, read_ranks, round_trip
from humeur.llm.language_id import drop_unknown_languages
from humeur.llm.mixing import mix_documents
from humeur.llm.near_duplicates import drop_near_duplicates
from humeur.llm.site_quality import drop_poor_documents
from humeur.llm.tables import keep, read_corpus_table


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a known language."""
    return drop_unknown_languages(spark, docs)


def select_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of good quality, given their text and their site."""
    return drop_poor_documents(spark, docs, read_corpus_table(spark, tables_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the proportions of the sources' target weights, shuffled."""
    return mix_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, with digests of the ids and of what they decode to."""
    found = round_trip(spark, read_ranks(rank_file()), F.col("text"), with_tokens=True)
    return docs.select("doc_id", "source", found.alias("found")).select("doc_id", "source", "found.*")


STAGES = [("language", identify_language), ("quality", select_quality), ("near_duplicates", remove_near_duplicates),
          ("mix", mix), ("tokens", tokenize)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, tables_dir), f"stage-{name}")
    return docs
