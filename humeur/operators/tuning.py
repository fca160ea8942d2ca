"""Choose a Naive Bayes model's settings by cross-validation, from one count of the examples.

Counts per fold are all that fitting needs: a model trained without a fold comes from the
total counts minus that fold's. The models of all candidates, a few numbers per class and
bucket, then travel to the examples as one row per fold.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from humeur.operators.features import with_hashed_counts
from humeur.operators.parallelism import explode_rows

FOLDS = 5
MODEL = "struct<labels: array<double>, pi: array<double>, theta: array<array<double>>>"
Counts = dict[float, dict[int, float]]
"""Class label -> bucket -> times seen; ``EXAMPLES`` is the bucket of the class's examples."""
EXAMPLES = -1


def with_candidate_features(examples: DataFrame, buckets: Sequence[int]) -> DataFrame:
    """``examples`` (id, label, tokens) with their fold and one feature column per bucket count."""
    df = examples.withColumn("fold", F.pmod("id", F.lit(FOLDS)).cast("int"))
    for number in buckets:
        df = with_hashed_counts(df, "tokens", number, out=f"features_{number}")
    return df


def count_folds(examples: DataFrame, buckets: Sequence[int]) -> dict[tuple[int, int], Counts]:
    """(bucket count, fold) -> counts, in one pass over the examples.

    At most folds x classes x buckets numbers reach the driver.
    """
    def entry(number: int, bucket: Column, count: Column) -> Column:
        return F.struct(F.lit(number).alias("number"), bucket.alias("bucket"), count.alias("count"))

    def entries(number: int) -> Column:
        seen = F.transform(f"features_{number}", lambda f: entry(number, f["bucket"], f["count"]))
        return F.concat(F.array(entry(number, F.lit(EXAMPLES), F.lit(1.0))), seen)

    rows = (examples.select("fold", "label", explode_rows(F.concat(*map(entries, buckets))).alias("seen"))
            .groupBy("fold", "label", "seen.number", "seen.bucket").agg(F.sum("seen.count").alias("count")).collect())
    counts: dict[tuple[int, int], Counts] = defaultdict(lambda: defaultdict(dict))
    for row in rows:
        counts[row["number"], row["fold"]][row["label"]][row["bucket"]] = row["count"]
    return counts


def fit_counts(parts: Sequence[Counts], buckets: int, smoothing: float) -> dict | None:
    """Labels, log priors and log probabilities of a model fitted on the sum of ``parts``;
    None without examples."""
    labels = sorted({label for part in parts for label in part})
    if not labels:
        return None
    sums = {label: [sum(part.get(label, {}).get(bucket, 0.0) for part in parts) for bucket in range(EXAMPLES, buckets)]
            for label in labels}
    examples = sum(counts[0] for counts in sums.values())
    pi = [math.log((sums[label][0] + smoothing) / (examples + smoothing * len(labels))) for label in labels]
    theta = [[math.log((seen + smoothing) / (sum(sums[label][1:]) + smoothing * buckets)) for seen in sums[label][1:]]
             for label in labels]
    return {"labels": labels, "pi": pi, "theta": theta}


def predict_with(features: Column, model: Column) -> Column:
    """The label that a model column (see ``MODEL``) predicts; ties go to the lowest class."""
    scores = F.transform(model["theta"], lambda theta, c: F.aggregate(
        features, F.lit(0.0), lambda total, f: total + f["count"] * F.get(theta, f["bucket"])) + F.get(model["pi"], c))
    return F.element_at(model["labels"], F.array_position(scores, F.array_max(scores)).cast("int"))


def cross_validate(spark: SparkSession, examples: DataFrame, buckets: Sequence[int], smoothings: Sequence[float]) -> DataFrame:
    """One row per candidate: num_features, smoothing, examples, correct, f1 and ``best``.

    ``examples`` come from ``with_candidate_features``. Each is predicted by the models that
    were fitted without its fold; without such a model the prediction is wrong.
    """
    candidates = list(product(buckets, smoothings))
    counts = count_folds(examples, buckets)
    models = [(fold, [fit_counts([counts[number, other] for other in range(FOLDS) if other != fold], number, smoothing)
                      for number, smoothing in candidates]) for fold in range(FOLDS)]
    table = F.broadcast(spark.createDataFrame(models, f"fold int, models array<{MODEL}>"))
    right = [F.count_if(predict_with(F.col(f"features_{number}"), F.col("models")[k]) == F.col("label")).alias(f"c{k}")
             for k, (number, _) in enumerate(candidates)]
    total, *correct = examples.join(table, "fold").agg(F.count(F.lit(1)), *right).first()
    rows = [(number, float(smoothing), total, hits, hits / total if total else 0.0)
            for (number, smoothing), hits in zip(candidates, correct, strict=True)]
    best = max(rows, key=lambda row: (row[4], -row[0], row[1]))
    return spark.createDataFrame([(*row, row is best) for row in rows],
                                 "num_features int, smoothing double, examples bigint, correct bigint, f1 double, best boolean")
