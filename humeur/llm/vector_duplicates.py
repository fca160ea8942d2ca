"""Near-duplicate vectors by p-stable hashing, confirmed by exact cosine.

Vectors are scaled to length one. Each of several tables projects them on random
directions, cuts every projection into steps, and files the vector under the steps
together. For Gaussian directions the chance to share a step depends only on the Euclidean
distance, so close vectors share a bucket in some table almost surely, and others rarely.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from humeur.llm.components import connected_components
from humeur.llm.tables import keep, read_corpus_table
from humeur.llm.texts import mix

TABLES = 32
DIRECTIONS = 16
STEP = 2.0
"""With these, a pair at a cosine of 0.95 shares a bucket with a probability of 0.98 (0.999
at 0.97), and a pair at right angles in 0.03 % of cases."""


@lru_cache(maxsize=8)
def _directions(length: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.RandomState(5)
    return random.standard_normal((length, TABLES * DIRECTIONS)), random.uniform(0, STEP, TABLES * DIRECTIONS)


def bucket_numbers(vectors: np.ndarray) -> np.ndarray:
    """One 64-bit bucket number per table for each row of ``vectors``."""
    directions, shifts = _directions(vectors.shape[1])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    steps = np.floor((unit @ directions + shifts) / STEP).astype(np.int64).view(np.uint64)
    steps = steps.reshape(len(vectors), TABLES, DIRECTIONS)
    numbers = np.broadcast_to(np.arange(TABLES, dtype=np.uint64) + np.uint64(vectors.shape[1] * TABLES), steps.shape[:2])
    for k in range(DIRECTIONS):
        numbers = mix(numbers * np.uint64(0x9E3779B97F4A7C15) + steps[:, :, k])
    return numbers.view(np.int64)


def _file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.column("embedding")
        lengths, ids = np.asarray(column.value_lengths()), batch.column("node").to_numpy()
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            vectors = np.asarray(column.take(pa.array(rows)).flatten(), np.float64).reshape(len(rows), length)
            yield pa.RecordBatch.from_arrays([pa.array(bucket_numbers(vectors).ravel()), pa.array(np.repeat(ids[rows], TABLES))],
                                             names=["bucket", "node"])


def _confirm(threshold: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column("left"), batch.column("right")
            same = np.asarray(left.value_lengths()) == np.asarray(right.value_lengths())
            batch = batch.filter(pa.array(same))
            starts = np.concatenate(([0], np.cumsum(np.asarray(batch.column("left").value_lengths()))))[:-1].astype(np.int64)
            if len(starts):
                x, y = (np.asarray(batch.column(side).flatten(), np.float64) for side in ("left", "right"))
                product, xx, yy = (np.add.reduceat(z, starts) for z in (x * y, x * x, y * y))
                yield batch.select(["a", "b"]).filter(pa.array(product >= threshold * np.sqrt(xx) * np.sqrt(yy)))
    return compare


def vector_groups(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link vectors (``vec_id``, ``embedding``) with a cosine of at least ``threshold``.

    One row per vector: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest vec_id reachable) and ``kept`` (whether that is its
    own). Equal vectors are compared once, whatever their number. Vectors that are null,
    zero, or hold null or non-finite components link with nothing, and neither do vectors
    of different lengths; rows without id have no component and are kept.
    """
    vectors = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")
    number = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.coalesce(F.col("vec_id").isNotNull() & number & F.exists("embedding", lambda x: x != 0), F.lit(False))
    classes = keep(vectors.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")), "vectors")

    filed = classes.select("node", "embedding").mapInArrow(_file, "bucket bigint, node bigint")
    shared = keep(filed, "buckets")
    pairs = (shared.alias("x").join(shared.alias("y"), "bucket").where("x.node < y.node")
             .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
    links = keep(pairs.join(classes.select(F.col("node").alias("a"), F.col("embedding").alias("left")), "a")
                 .join(classes.select(F.col("node").alias("b"), F.col("embedding").alias("right")), "b")
                 .select("a", "b", "left", "right").mapInArrow(_confirm(threshold), "a bigint, b bigint"), "links")

    sizes = classes.select(F.col("node").alias("b"), "copies")
    partners = (links.union(links.select("b", "a")).join(sizes, "b").groupBy(F.col("a").alias("node"))
                .agg(F.sum("copies").alias("partners")))
    found = (classes.join(partners, "node", "left").join(connected_components(links), "node", "left")
             .select("embedding", (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    linked = vectors.where(usable).join(found, "embedding").select("vec_id", "n_links", "component_id")
    alone = vectors.where(~usable).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def group_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all vectors, whatever their labels; see ``vector_groups``."""
    return vector_groups(read_corpus_table(spark, tables_dir, "embeddings"))
