"""Exact top-k search by integer inner product, term at a time.

Vectors are read as sparse rows of integer weights. Candidates are dealt into blocks; a
task holds one block as postings (for each component, the vectors that have it and their
weights) and adds each query's weighted postings into a dense array of scores. It keeps
the best of its block, and the blocks' best are merged per query.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from humeur.llm.tables import read_corpus_table

BLOCK_ROWS = 16_384
"""Candidates, and queries, that meet in one task at most, on average."""

LEAST_BLOCKS = 8


def weights_of(column: pa.Array, scale: float) -> np.ndarray:
    """Rows of ``floor(scale * x)``; shorter vectors are filled up with zeros."""
    lengths = np.asarray(column.value_lengths().fill_null(0)).astype(np.int64)
    rows = np.zeros((len(column), int(lengths.max(initial=0))), np.int64)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = np.floor(scale * np.asarray(column.flatten(), np.float64))
    return rows


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, block: np.ndarray, ids: np.ndarray, k: int) -> tuple:
    """Query ids, candidate ids and scores of each query's ``k`` best in a block.

    Equal scores go to the smaller id. A candidate with the query's own id is left out.
    """
    order = np.argsort(ids, kind="stable")
    ids, block = ids[order], block[order]
    postings = []
    for column in block.T:
        holders = np.flatnonzero(column)
        postings.append((slice(None) if len(holders) == len(column) else holders, column[holders]))
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for query, query_id in zip(queries, query_ids, strict=True):
        scores = np.zeros(len(ids), np.int64)
        for term in np.flatnonzero(query[:len(postings)]):
            holders, weights = postings[term]
            scores[holders] += query[term] * weights
        others = np.flatnonzero(ids != query_id)
        own = scores[others]
        if len(own) > k:
            least = np.partition(own, len(own) - k)[len(own) - k]
            above = np.flatnonzero(own > least)
            best = np.concatenate((above, np.flatnonzero(own == least)[:k - len(above)]))
        else:
            best = np.arange(len(own))
        found.append((np.full(len(best), query_id), ids[others[best]], own[best]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3


def search(queries: DataFrame, candidates: DataFrame, k: int = 5, scale: float = 256.0) -> DataFrame:
    """Each query's ``k`` best candidates: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``embedding``. The score is the inner product of
    ``floor(scale * x)``; components one vector lacks count as zero. Ties go to the smaller
    vec_id, and a query never finds its own id. Rows with a null id, and vectors that are
    null or hold null or non-finite components, take no part; queries that share an id
    count once.
    """
    def usable(rows: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        return rows.select(F.col("vec_id").cast("bigint"), "embedding").where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)

    queries, candidates = usable(queries).dropDuplicates(["vec_id"]), usable(candidates)
    blocks = max(LEAST_BLOCKS, ceil(candidates.count() / BLOCK_ROWS))
    groups = max(1, ceil(queries.count() / BLOCK_ROWS))

    def dealt(rows: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        """Rows with their own number, once for each number of the other side."""
        return rows.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(own_count)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))).alias(other))

    def match(left: pa.Table, right: pa.Table) -> pa.Table:
        query, block = (weights_of(x["embedding"].combine_chunks(), scale) for x in (left, right))
        found = best_of_block(query, left["vec_id"].to_numpy(), block, right["vec_id"].to_numpy(), k)
        return pa.table([pa.array(x, pa.int64()) for x in found], names=["query_id", "vec_id", "score"])

    keys = ["block", "query_group"]
    best = (dealt(queries, "query_group", groups, "block", blocks).groupBy(*keys)
            .cogroup(dealt(candidates, "block", blocks, "query_group", groups).groupBy(*keys))
            .applyInArrow(match, "query_id bigint, vec_id bigint, score bigint"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best matches among all vectors for every vector whose id is divisible by 50."""
    vectors = read_corpus_table(spark, tables_dir, "embeddings")
    return search(vectors.where("vec_id % 50 = 0"), vectors)
