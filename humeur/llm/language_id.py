"""Language identification: multinomial naive Bayes over hashed character n-grams.

Spark counts the n-grams of labelled documents per language; the log-probability matrix
(languages x buckets, a fixed size per language) is broadcast, and tasks score batches of
documents as sparse rows of bucket occurrences in NumPy.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from humeur.llm.tables import read_corpus_table
from humeur.llm.texts import chunks, code_points, text_sums

ORDERS = (1, 2, 3)
"""Lengths of the character n-grams."""

BUCKETS = 1 << 15
UNKNOWN = "und"
SMOOTHING = 0.5


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Per code point: its lower-case letter, or 0 for anything but a letter."""
    table = np.zeros(0x110000, np.uint32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            lower = char.lower()
            table[point] = ord(lower) if len(lower) == 1 else point
    return table


def _occurrences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse rows of a chunk: text numbers and buckets, one entry per n-gram, sorted by
    text; and the number of letters in each text."""
    points, offsets = code_points(data, offsets)
    letters = np.concatenate((_letters()[points].astype(np.uint64), np.zeros(max(ORDERS), np.uint64)))
    size = len(points)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    left = offsets[1:][text] - np.arange(size)
    code = np.zeros(size, np.uint64)
    texts, buckets = [], []
    for order in range(1, max(ORDERS) + 1):
        code = (code + letters[order - 1:order - 1 + size] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        if order in ORDERS:
            # An n-gram lies within one text and has a letter in its first two places.
            valid = (left >= order) & ((letters[:size] > 0) | ((letters[1:size + 1] > 0) & (order > 1)))
            texts.append(text[valid])
            buckets.append((((code[valid] ^ (code[valid] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9))
                            >> np.uint64(49)).astype(np.int64))
    return np.concatenate(texts), np.concatenate(buckets), text_sums(letters[:size] > 0, offsets)


@dataclass(frozen=True)
class LanguageModel:
    """Log priors and, per bucket, the log probability in each language."""

    languages: tuple[str, ...]
    log_prior: np.ndarray
    log_prob: np.ndarray  # buckets x languages


def train_language_model(docs: DataFrame, documents_per_language: int = 5_000,
                         text: str = "text", language: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Fit the model to labelled documents.

    Each language contributes about ``documents_per_language`` documents, picked by a hash
    of ``key`` (all of them where there are fewer), read as whole texts. Rows without text
    or language are left out. Without any labelled row the model knows no language.
    """
    labelled = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    totals = {row[0]: row[1] for row in labelled.groupBy(language).count().collect()}
    languages = tuple(sorted(totals))
    if not languages:
        return LanguageModel((), np.zeros(0), np.zeros((BUCKETS, 0), np.float32))
    share = F.create_map(*(F.lit(x) for name in languages
                           for x in (name, min(1.0, documents_per_language / totals[name]))))
    draw = F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    sample = labelled.where(draw < share[F.col(language)]).select(
        F.col(language).alias("language"), F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
        for batch in batches:
            names, row = batch.column("language").to_pylist(), 0
            for data, offsets in chunks(batch.column("text")):
                texts, buckets, _ = _occurrences(data, offsets)
                own = np.array([languages.index(x) for x in names[row:row + len(offsets) - 1]])
                for number in np.unique(own):
                    counts[languages[number]] += np.bincount(buckets[own[texts] == number], minlength=BUCKETS)
                row += len(offsets) - 1
        for name, found in counts.items():
            used = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(found[used])],
                names=["language", "bucket", "n"])

    counted = (sample.mapInArrow(count, "language string, bucket int, n bigint")
               .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow())
    matrix = np.full((len(languages), BUCKETS), SMOOTHING)
    numbers = np.array([languages.index(x) for x in counted["language"].to_pylist()], np.int64)
    matrix[numbers, counted["bucket"].to_numpy()] += counted["n"].to_numpy()
    prior = np.array([totals[x] for x in languages], float)
    return LanguageModel(languages, np.log(prior / prior.sum()),
                         np.log(matrix / matrix.sum(axis=1, keepdims=True)).T.astype(np.float32).copy())


def predict(model: LanguageModel, column: pa.Array) -> tuple[list[str], np.ndarray]:
    """Language and its posterior probability for each text."""
    names, scores = [], []
    for data, offsets in chunks(column):
        texts, buckets, letters = _occurrences(data, offsets)
        size = len(offsets) - 1
        if not model.languages:
            names += [UNKNOWN] * size
            scores.append(np.zeros(size))
            continue
        logs = np.stack([np.bincount(texts, weights=weights[buckets], minlength=size)
                         for weights in model.log_prob.T], axis=1) + model.log_prior
        top = logs.argmax(axis=1)
        score = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        names += [model.languages[k] if n else UNKNOWN for k, n in zip(top, letters, strict=True)]
        scores.append(np.where(letters > 0, score, 0.0))
    return names, np.concatenate(scores) if scores else np.zeros(0)


def language_of(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct (``lang_pred``, ``score``) for a text column.

    ``lang_pred`` is one of the model's languages, or ``und`` with score 0 for a null text
    and one without letters; the score is the language's posterior probability.
    """
    shared = spark.sparkContext.broadcast(model)

    def identify(column: pa.Array) -> pa.Array:
        names, scores = predict(shared.value, column)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          names=["lang_pred", "score"])

    # Declared non-deterministic so that a filter on the result doesn't run it again.
    return F.arrow_udf(identify, "lang_pred string, score double").asNondeterministic()(text)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` in a language that their own ``lang`` labels teach, with their
    own columns. Texts without letters go, and those that no language explains better than
    all others together."""
    model = train_language_model(docs)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                       language_of(spark, model, F.col("text")).alias("found"))
    return rows.where((F.col("found.lang_pred") != UNKNOWN) & (F.col("found.score") >= least_score)).select("row.*")


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document.

    The model learns from documents whose ``crc32(doc_id) mod 5`` is not 0; the others are
    marked ``held_out``. Columns: doc_id, held_out, lang_pred, score.
    """
    docs = read_corpus_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = train_language_model(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language_of(spark, model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))
