"""Document quality by hierarchical empirical Bayes.

A classifier fitted to labelled documents reads each text and gives evidence: how much
likelier the text makes good quality. The probabilities are summed per host and per path
of a host. Each host's rate of good documents is shrunk toward the global rate, and each
path's toward its host's, the more the fewer documents it has; how fast depends on how
much sites really differ. A document's score combines its evidence with its path's rate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from humeur.llm.tables import keep, labelled_sample, read_corpus_table
from humeur.llm.texts import chunks, text_sums, word_hashes

NO_TEXT = -10.0
"""Evidence of a document without words."""

MOST_EVIDENCE = 10.0


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Shape of each text, one row per text: shares of kinds of characters, length of words
    and text, and how much of it repeats."""
    upper = (data >= 65) & (data <= 90)
    lower = (data >= 97) & (data <= 122)
    digit = (data >= 48) & (data <= 57)
    wide = data >= 128
    space = (data == 32) | ((data >= 9) & (data <= 13))
    stop = (data == 46) | (data == 44)
    sign = ~(upper | lower | digit | wide | space | stop)
    size = np.maximum(np.diff(offsets), 1)
    words, at = word_hashes(data, offsets)
    count = np.diff(at)
    pairs = words[:-1] * np.uint64(3) + words[1:] if len(words) else words
    fresh = np.array([len(np.unique(pairs[a:max(a, b - 1)])) for a, b in zip(at, at[1:], strict=False)], float)
    same = np.concatenate((words[1:] == words[:-1], [False])) if len(words) else np.zeros(0, bool)
    columns = [*(text_sums(kind, offsets) / size for kind in (upper, digit, stop, sign, data == 10)),
               np.log1p(text_sums(sign, offsets)), np.log1p(count), size / np.maximum(count, 1),
               text_sums(same, at) / np.maximum(count, 1), 1 - fresh / np.maximum(count - 1, 1)]
    return np.stack(columns, axis=1)


def _terms(shape: np.ndarray) -> np.ndarray:
    """Standardised features with their squares and products, and a constant."""
    shape = np.clip(shape, -5, 5)
    rows, columns = np.triu_indices(shape.shape[1])
    return np.concatenate((shape, shape[:, rows] * shape[:, columns] / 5, np.ones((len(shape), 1))), axis=1)


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    base: float  # log-odds of good quality among the labelled documents

    def evidence(self, column: pa.Array) -> np.ndarray:
        """Log-likelihood ratio of good against poor quality for each text."""
        found = []
        for chunk in chunks(column):
            shape = features(*chunk)
            line = _terms((shape - self.mean) / self.scale) @ self.weights - self.base
            found.append(np.where(shape[:, 6] > 0, np.clip(line, -MOST_EVIDENCE, MOST_EVIDENCE), NO_TEXT))
        return np.concatenate([*found, np.zeros(0)])


def fit_quality_model(sample: DataFrame) -> QualityModel:
    """Fit a logistic regression to a bounded sample (``text``, ``label`` 1 for good).

    Without documents of both labels no text carries evidence.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(*chunk) for chunk in chunks(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(np.concatenate(rows)) if rows else [], pa.list_(pa.float64())),
                 batch.column("label").cast(pa.float64())], names=["shape", "label"])

    points = sample.select("text", "label").mapInArrow(measure, "shape array<double>, label double").toArrow()
    good = points["label"].to_numpy() > 0
    width = features(np.zeros(0, np.uint8), np.zeros(2, np.int64)).shape[1]
    if not good.any() or good.all():
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(_terms(np.zeros((1, width))).shape[1]), 0.0)
    shape = np.array(points["shape"].to_pylist())
    mean, scale = shape.mean(axis=0), shape.std(axis=0) + 1e-6
    x, weights = _terms((shape - mean) / scale), 0.0
    weights = np.zeros(x.shape[1])
    penalty = np.full(len(weights), 1.0)
    penalty[-1] = 1e-3
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (good - p) - penalty * weights)
    return QualityModel(mean, scale, weights, float(np.log(good.sum() / (~good).sum())))


def evidence_of(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    shared = spark.sparkContext.broadcast(model)
    return F.arrow_udf(lambda column: pa.array(shared.value.evidence(column)), "double").asNondeterministic()(text)


def _shrunk(good: Column, n: Column, toward: Column, strength: Column) -> Column:
    return (good + strength * toward) / (n + strength)


def _strength(rates: DataFrame, good: str, n: str, toward: str) -> float:
    """How many documents the level above counts for, from how much the rates really vary.

    The variance between sites is what the observed rates vary beyond chance; a beta
    distribution with that variance has this many pseudo-observations.
    """
    rate, centre = F.col(good) / F.col(n), F.col(toward)
    chance = centre * (1 - centre) / F.col(n)
    row = rates.where(F.col(n) > 1).agg(
        F.sum(F.col(n) * ((rate - centre) ** 2 - chance)) / F.sum(n), F.sum(F.col(n) * centre * (1 - centre)) / F.sum(n)).first()
    between, spread = row[0] or 0.0, row[1] or 0.0
    return min(max(spread / max(between, 1e-6) - 1, 1.0), 1e6)


def site_rates(documents: DataFrame, base: float) -> DataFrame:
    """Posterior rate of good documents per ``host`` and ``path``.

    ``documents`` has ``host``, ``path`` and ``evidence``; null hosts and paths are values
    of their own. ``base`` is the log-odds of good quality before any evidence. Partial
    sums go into the shuffle, so a host with a third of all documents costs no more.
    """
    probability = 1 / (1 + F.exp(-(F.col("evidence") + base)))
    paths = keep(documents.groupBy("host", "path").agg(F.sum(probability).alias("good"), F.count(F.lit(1)).alias("n")), "paths")
    hosts = paths.groupBy("host").agg(F.sum("good").alias("host_good"), F.sum("n").alias("host_n"))
    total = paths.agg(F.sum("good"), F.sum("n")).first()
    everywhere = min(max((total[0] or 0.5) / (total[1] or 1), 1e-4), 1 - 1e-4)
    hosts = hosts.withColumn("everywhere", F.lit(everywhere))
    host_strength = _strength(hosts, "host_good", "host_n", "everywhere")
    hosts = hosts.select("host", _shrunk(F.col("host_good"), F.col("host_n"), F.lit(everywhere), F.lit(host_strength)).alias("host_rate"))
    both = paths.alias("p").join(hosts.alias("h"), F.col("p.host").eqNullSafe(F.col("h.host"))).select("p.*", "h.host_rate")
    path_strength = _strength(both, "good", "n", "host_rate")
    return both.select("host", "path", "host_rate",
                       _shrunk(F.col("good"), F.col("n"), F.col("host_rate"), F.lit(path_strength)).alias("path_rate"))


def _with_rates(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the site's rates and the ``score`` to documents with ``evidence``."""
    rates = rates.select(F.col("host").alias("rated_host"), F.col("path").alias("rated_path"), "host_rate", "path_rate")
    joined = documents.join(rates, F.col("host").eqNullSafe(F.col("rated_host")) & F.col("path").eqNullSafe(F.col("rated_path")))
    odds = F.col("evidence") + F.log(F.col("path_rate") / (1 - F.col("path_rate")))
    return joined.drop("rated_host", "rated_path").withColumn("score", 1 / (1 + F.exp(-odds)))


def score_sites(documents: DataFrame, base: float) -> DataFrame:
    """``documents`` (``host``, ``path``, ``evidence``) with ``host_rate``, ``path_rate``
    and ``score``, the probability of good quality."""
    return _with_rates(documents, site_rates(documents, base))


def score_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.5, max_documents: int = 20_000) -> DataFrame:
    """Quality of every document, its source taken as the host and its language as the path.

    The classifier learns from up to about ``max_documents`` labelled documents. Columns:
    doc_id, host, path, evidence, host_rate, path_rate, score, kept (score from
    ``threshold`` on). Documents without words get the lowest evidence.
    """
    docs = read_corpus_table(spark, tables_dir, "documents")
    model = fit_quality_model(labelled_sample(docs, read_corpus_table(spark, tables_dir, "labels"), "quality", max_documents))
    documents = docs.select("doc_id", F.col("source").alias("host"), F.col("lang").alias("path"),
                            evidence_of(spark, model, F.col("text")).alias("evidence"))
    return score_sites(keep(documents, "evidence"), model.base).withColumn("kept", F.col("score") >= threshold)


def drop_poor_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame, threshold: float = 0.5,
                        max_documents: int = 20_000) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with their own columns."""
    model = fit_quality_model(labelled_sample(docs, labels, "quality", max_documents))
    wrapped = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col("source").alias("host"),
                          F.col("lang").alias("path"), evidence_of(spark, model, F.col("text")).alias("evidence"))
    wrapped = keep(wrapped, "evidence")
    rates = site_rates(wrapped.select("host", "path", "evidence"), model.base)
    return _with_rates(wrapped, rates).where(F.col("score") >= threshold).select("row.*")
