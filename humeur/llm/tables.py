"""Reading the corpus tables and keeping intermediate ones in the shared job folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from humeur.session import job_folder


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    This cuts the lineage: later steps reread files instead of repeating the work, also
    after the executors that did it are lost.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_documents: int) -> DataFrame:
    """Whole texts of labelled documents: ``text`` and ``label``, for fitting a model.

    About ``max_documents`` labels are picked by a hash of ``doc_id`` (all, if there are
    fewer), so their ids are few enough to be sent to every task, and documents aren't
    shuffled. Rows with a null text, label or id are left out; equal texts count once.
    """
    known = labels.select("doc_id", F.col(label).alias("label")).where(f"doc_id IS NOT NULL AND {label} IS NOT NULL")
    share = min(1.0, max_documents / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    return (docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(picked), "doc_id")
            .groupBy(F.xxhash64("text").alias("same")).agg(F.first("text").alias("text"), F.max("label").alias("label"))
            .drop("same"))
