"""Hashed term-count features, the input of the Naive Bayes models.

A token's bucket is its signed 32-bit MurmurHash3 (x86, seed 42) over its UTF-8 bytes,
taken modulo the bucket count as a non-negative remainder: exactly Spark ML's
``HashingTF``, which runs JVM-side. Features are kept as an
``array<struct<bucket:int, count:double>>`` of the non-empty buckets in ascending order,
which is what the models and the stored examples use.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES_TYPE = "array<struct<bucket:int,count:double>>"


def sparse_counts(vector: Column) -> Column:
    """The entries of a sparse Spark ML vector as (bucket, count) pairs.

    Read from the vector's own lists of indices and values, so a text costs as much as it has
    buckets with words, not as much as the model has buckets.
    """
    entries = F.unwrap_udt(vector)
    return F.arrays_zip(entries["indices"].alias("bucket"), entries["values"].alias("count"))


def with_hashed_counts(df: DataFrame, tokens: str = "tokens", num_features: int = 250,
                       out: str = "features") -> DataFrame:
    """Add ``out``: the bucket counts of ``tokens`` (null tokens count as none)."""
    tmp_in, tmp_vec = f"_{out}_tokens", f"_{out}_vector"
    df = df.withColumn(tmp_in, F.coalesce(F.col(tokens), F.array().cast("array<string>")))
    hashed = HashingTF(inputCol=tmp_in, outputCol=tmp_vec, numFeatures=num_features).transform(df)
    return hashed.withColumn(out, sparse_counts(F.col(tmp_vec))).drop(tmp_in, tmp_vec)


def hash_vector(df: DataFrame, tokens: str, num_features: int, out: str) -> DataFrame:
    """Add ``out`` as a Spark ML vector of bucket counts (for fitting models)."""
    return HashingTF(inputCol=tokens, outputCol=out, numFeatures=num_features).transform(df)
