"""Toxicity scores from a weighted lexicon matched by an Aho-Corasick automaton.

Texts are folded first: look-alike letters become Latin ones, digits and signs that stand
for letters inside words become those letters, and everything else separates words. The
lexicon holds whole words and beginnings of words with weights learned from labelled
documents. Matches inside exception phrases don't count. The summed weight is set against
the text's length, and a logistic curve fitted to the same documents turns it into a
probability.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from humeur.llm.tables import keep, labelled_sample, read_corpus_table
from humeur.llm.texts import chunks, code_points, text_sums

LOOK_ALIKES = {"а": "a", "с": "c", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o", "р": "p",
               "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o",
               "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ɡ": "g"}
"""Cyrillic, Greek and other letters that look like Latin ones."""

SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
"""Digits and signs written for letters; they count as such only before a letter."""

EXCEPTIONS = ("trash can", "trash bin", "clown fish", "class clown", "sore loser")
"""Phrases in which a listed word is harmless."""

PREFIXES = range(4, 9)
"""Lengths of the word beginnings that may enter the lexicon."""

MISTAKES = 0.05
"""Expected number of lexicon entries that chance alone would let in."""

LEAST_SEEN = 5
"""Documents that must hold a term before it can enter the lexicon."""


@lru_cache(maxsize=1)
def _folds() -> tuple[np.ndarray, np.ndarray]:
    """Per code point: its folded letter (0 if none), and the letter it may stand for."""
    letters, stands = np.zeros(0x110000, np.uint32), np.zeros(0x110000, np.uint32)
    for point in range(0x30000):
        char = chr(point)
        wide = unicodedata.normalize("NFKC", char) if point >= 0x2000 else char
        lower = wide.lower()
        lower = LOOK_ALIKES.get(lower, lower)
        if len(lower) == 1 and lower.isalpha():
            letters[point] = ord(lower)
    for char, letter in SUBSTITUTES.items():
        stands[ord(char)] = ord(letter)
    return letters, stands


def fold(data: np.ndarray, offsets: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Folded texts of a chunk, each with a space at both ends, and their word counts."""
    points, offsets = code_points(data, offsets)
    letters, stands = _folds()
    found, other = letters[points], stands[points]
    after = np.concatenate((found[1:] > 0, [False]))
    after[offsets[1:-1] - 1] = False
    folded = np.where((found == 0) & (other > 0) & after, other, found)
    before = np.concatenate(([0], folded))
    before[offsets[:-1]] = 0  # a text's first letter starts a word, whatever text lies before it
    starts = (folded > 0) & (before[:-1] == 0)
    folded[folded == 0] = 32
    whole = folded.tobytes().decode("utf-32-le")
    return [f" {whole[a:b]} " for a, b in zip(offsets, offsets[1:], strict=False)], text_sums(starts, offsets)


@dataclass(frozen=True)
class Lexicon:
    """Weights of terms in folded text, exception phrases, and the fitted curve.

    A term that starts and ends with a space is a word; one without the last space is the
    beginning of a word.
    """

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    slope: float = 1.0
    intercept: float = 0.0

    def automaton(self) -> ahocorasick.Automaton:
        built = ahocorasick.Automaton()
        for phrase in self.exceptions:
            built.add_word(f" {phrase} ", (len(phrase) + 1, None))
        for term, weight in self.weights.items():
            built.add_word(term, (len(term.rstrip()) - 1 + term.endswith(" "), weight))
        built.make_automaton()
        return built


def densities(automaton: ahocorasick.Automaton, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Summed weight of the matches in each text, set against the logarithm of its length.

    At most one entry counts for each word: the one of the largest weight.
    """
    texts, words = fold(data, offsets)
    totals = np.zeros(len(texts))
    if len(automaton):
        for k, text in enumerate(texts):
            best: dict[int, float] = {}
            harmless: list[tuple[int, int]] = []
            for end, (length, weight) in automaton.iter(text):
                start = end - length
                if weight is None:
                    harmless.append((start, end))
                else:
                    best[start] = max(weight, best.get(start, 0.0))
            totals[k] = sum(weight for start, weight in best.items()
                            if not any(a <= start < b for a, b in harmless))
    return totals / np.log(math.e + words)


def learn_lexicon(sample: DataFrame, exceptions: Sequence[str] = EXCEPTIONS) -> Lexicon:
    """Learn weights from a sample of documents (``text``, ``label`` 1 for toxic or 0).

    A term enters the lexicon if so uneven a split between toxic and other documents would
    hardly arise by chance among all the terms seen; its weight is the log-odds. Of terms
    that say the same, the shortest stays, and a term goes that only occurs beside the
    same stronger ones, as ordinary words of a much-copied text do. Without labels, or
    with labels of one kind only, the lexicon is empty and every text scores alike.
    """
    sample = keep(sample.select("text", F.col("label").alias("toxic")), "toxic-sample")
    sizes = {bool(row[0]): row[1] for row in sample.groupBy("toxic").count().collect()}
    toxic_total, clean_total = sizes.get(True, 0), sizes.get(False, 0)
    if not toxic_total or not clean_total:
        return Lexicon({}, tuple(exceptions), 0.0, 0.0 if toxic_total else -5.0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            labels, row = batch.column("toxic").to_pylist(), 0
            for data, offsets in chunks(batch.column("text")):
                for text in fold(data, offsets)[0]:
                    words = set(text.split())
                    terms = {f" {word} " for word in words} | {
                        f" {word[:k]}" for word in words for k in PREFIXES if len(word) >= k}
                    (toxic if labels[row] else clean).update(terms)
                    row += 1
            if len(toxic) + len(clean) > 1_000_000:
                yield _counted(toxic, clean)
                toxic, clean = Counter(), Counter()
        yield _counted(toxic, clean)

    counted = (sample.select("text", "toxic").mapInArrow(count, "term string, toxic bigint, clean bigint")
               .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    rate = toxic_total / (toxic_total + clean_total)
    weight = (F.log((F.col("toxic") + 0.5) / (toxic_total + 1.0))
              - F.log((F.col("clean") + 0.5) / (clean_total + 1.0)))
    # Twice the log-likelihood ratio of the term's own share of toxic documents.
    seen = F.col("toxic") + F.col("clean")
    gain = (F.col("toxic") * F.log(F.col("toxic") / seen / rate)
            + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / seen / (1 - rate))).otherwise(0.0))
    counted = keep(counted.where(seen >= LEAST_SEEN), "toxic-terms")
    terms = counted.count()
    chosen = (counted.where((F.col("toxic") > 0) & (F.col("toxic") / seen > 0.5))
              .select("term", weight.alias("weight"), gain.alias("gain"))
              .where(F.col("gain") > math.log(max(terms, 1) / MISTAKES)).collect())
    weights: dict[str, float] = {}
    for row in sorted(chosen, key=lambda row: (-row.gain, len(row.term), row.term)):
        if not any(row.term[:k] in weights for k in range(2, len(row.term))):
            weights[row.term] = row.weight
    return _fit_curve(_without_echoes(Lexicon(weights, tuple(exceptions)), sample), sample)


def _counted(toxic: Counter, clean: Counter) -> pa.RecordBatch:
    terms = list(toxic.keys() | clean.keys())
    return pa.RecordBatch.from_arrays(
        [pa.array(terms, pa.string()), pa.array([toxic[t] for t in terms], pa.int64()),
         pa.array([clean[t] for t in terms], pa.int64())], names=["term", "toxic", "clean"])


def _without_echoes(lexicon: Lexicon, sample: DataFrame) -> Lexicon:
    """The terms found without stronger ones, or in varied company: copies of one text
    always show the same terms together."""
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for number, term in enumerate(lexicon.weights):
            automaton.add_word(term, number)
        automaton.make_automaton()
        for batch in batches:
            found = [sorted({number for _, number in automaton.iter(text)}) if len(automaton) else []
                     for chunk in chunks(batch.column("text")) for text in fold(*chunk)[0]]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32()))], names=["terms"])

    rows = sample.where("toxic > 0").select("text").mapInArrow(match, "terms array<int>").toArrow()["terms"].to_pylist()
    holders: dict[int, list[int]] = {}
    for row, terms in enumerate(rows):
        for number in terms:
            holders.setdefault(number, []).append(row)
    company: list[frozenset[int]] = [frozenset()] * len(rows)  # kept terms of each document
    kept = {}
    for number, (term, weight) in enumerate(lexicon.weights.items()):  # strongest first
        own = holders.get(number, [])
        alone = sum(not company[row] for row in own)
        if alone >= min(LEAST_SEEN, 0.1 * len(own)) or len({company[row] for row in own}) >= LEAST_SEEN:
            kept[term] = weight
            for row in own:
                company[row] |= {number}
    return Lexicon(kept, lexicon.exceptions)


def _fit_curve(lexicon: Lexicon, sample: DataFrame) -> Lexicon:
    """Fit the logistic curve from densities to labels by Newton's method, with a small
    penalty that keeps the slope finite where the labels are separable."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            found = [densities(automaton, *chunk) for chunk in chunks(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([*found, np.zeros(0)])), batch.column("toxic").cast(pa.float64())],
                                             names=["density", "toxic"])

    points = sample.select("text", "toxic").mapInArrow(measure, "density double, toxic double").toArrow()
    x = np.stack([points["density"].to_numpy(), np.ones(len(points))], axis=1)
    y, fitted = points["toxic"].to_numpy() > 0, np.zeros(2)
    penalty = np.diag([0.1, 1e-3])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ fitted, -30, 30)))
        fitted += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ fitted)
    return Lexicon(lexicon.weights, lexicon.exceptions, float(fitted[0]), float(fitted[1]))


def toxicity(spark: SparkSession, lexicon: Lexicon, text: Column) -> Column:
    """Probability (0 to 1) that a text is toxic; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(lexicon)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = shared.value.automaton()
        for column in batches:
            found = np.concatenate([*(densities(automaton, *chunk) for chunk in chunks(column)), np.zeros(0)])
            line = np.clip(shared.value.slope * found + shared.value.intercept, -30, 30)
            yield pa.array(1 / (1 + np.exp(-line)))

    return F.arrow_udf(score, "double").asNondeterministic()(text)


def score_toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.3,
                   max_documents: int = 50_000) -> DataFrame:
    """Toxicity of every document.

    The lexicon is learned from up to about ``max_documents`` labelled documents whose
    ``crc32(doc_id) mod 4`` is not 2; the others are marked ``held_out``. Columns: doc_id, held_out, score, predicted (1 from
    ``threshold`` on).
    """
    docs = read_corpus_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = read_corpus_table(spark, tables_dir, "labels").where(~held_out)
    lexicon = learn_lexicon(labelled_sample(docs, labels, "toxic", max_documents))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity(spark, lexicon, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
