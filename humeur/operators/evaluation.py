"""Compare saved sentiment models against the archive's weak labels.

All models are scored in one pass: the examples are cleaned and hashed once (once per
distinct bucket count), and every example gets one array with the predictions of all
models. The models' parameters stay in their table; each group of models enters the pass as
the result of a subquery, so neither the plan nor the driver's Python grows with them.

F1 here is micro-averaged, which for single-label predictions equals accuracy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from humeur.functions.sql_literals import string_array
from humeur.operators.features import with_hashed_counts
from humeur.operators.naive_bayes import predictions
from humeur.operators.parallelism import explode_rows

MODELS_AT_ONCE = 1_000
"""Models whose parameters form one value of a subquery (6 MB with 250 buckets and 3 classes)."""


def model_names(models: DataFrame) -> list[tuple[str, int]]:
    """Path and bucket count of each model, by path, after a check of the parameters' sizes."""
    fits = ((F.size("labels") == F.size("pi")) & (F.size("labels") == F.size("theta"))
            & F.forall("theta", lambda t: F.size(t) == F.col("num_features")))
    rows = models.select("model_path", "num_features", fits.alias("fits")).collect()
    broken = sorted(r["model_path"] for r in rows if not r["fits"])
    if broken:
        raise ValueError(f"{broken[0]}: labels, pi, theta and num_features disagree in size")
    return sorted((r["model_path"], r["num_features"]) for r in rows)


def with_predictions(examples: DataFrame, models: DataFrame, tokens: str = "tokens", others: Sequence[str] = (),
                     at_once: int = MODELS_AT_ONCE) -> DataFrame:
    """``examples`` (id, label, tokens and ``others``) with ``predictions``, an array of
    (model_path, prediction) for all ``models``, by path."""
    names = model_names(models)
    df, sizes = examples, sorted({n for _, n in names})
    for n in sizes:
        df = with_hashed_counts(df, tokens, n, out=f"features_{n}")
    parameters = F.array_sort(F.collect_list(F.struct("model_path", "num_features", "labels", "pi", "theta")))
    groups = {}
    for start in range(0, len(names), at_once):
        first, last = names[start][0], names[min(start + at_once, len(names)) - 1][0]
        groups[f"models_{start}"] = models.where(F.col("model_path").between(first, last)).agg(parameters).scalar()
    # Functions of arrays take no subqueries, but take columns that come from one.
    df = df.select("*", *(group.alias(name) for name, group in groups.items()))
    features = F.create_map(*[c for n in sizes for c in (F.lit(n), F.col(f"features_{n}"))])
    none = F.array().cast("array<struct<model_path:string,prediction:double>>")
    found = F.concat(none, *(predictions(features, F.col(name)) for name in groups))
    return df.select("id", "label", *others, found.alias("predictions"))


def long_predictions(predicted: DataFrame, others: Sequence[str] = ()) -> DataFrame:
    """One row per model and example: model_path, id, label, ``others``, prediction."""
    exploded = predicted.select("id", "label", *others, explode_rows(F.col("predictions")).alias("m"))
    return exploded.where(F.col("m").isNotNull()).select("m.model_path", "id", "label", *others, "m.prediction")


def accuracy(predicted: DataFrame, models: DataFrame) -> DataFrame:
    """model_path, examples, correct, f1 (= correct / examples, 0.0 without examples)."""
    counts = long_predictions(predicted).groupBy("model_path").agg(
        F.count(F.lit(1)).alias("examples"), F.count_if(F.col("prediction") == F.col("label")).alias("correct"))
    return models.select("model_path").join(counts, "model_path", "left").fillna(0, ["examples", "correct"]).withColumn(
        "f1", F.coalesce(F.try_divide("correct", "examples"), F.lit(0.0)))


def accuracy_by(predicted: DataFrame, key: str) -> DataFrame:
    """model_path, ``key``, examples, correct and accuracy, for each value of ``key``."""
    return (long_predictions(predicted, [key]).groupBy("model_path", key)
            .agg(F.count(F.lit(1)).alias("examples"), F.count_if(F.col("prediction") == F.col("label")).alias("correct"))
            .withColumn("accuracy", F.col("correct") / F.col("examples")))


def agreement(predicted: DataFrame, models: DataFrame) -> DataFrame:
    """For each pair of models (a < b by path): examples and the share predicted alike.

    Examples that all models predict in the same way are counted first, and pairs are then
    compared once for each such pattern. Without examples the share is 0.0.
    """
    paths = [path for path, _ in model_names(models)]
    names = string_array(paths)
    pattern = F.transform("predictions", lambda p: p["prediction"])
    patterns = predicted.groupBy(pattern.alias("pattern")).agg(F.count(F.lit(1)).alias("n"))
    # A pattern that no example counts for brings in every pair, also without examples.
    patterns = patterns.union(predicted.sparkSession.range(1).select(F.array_repeat(F.lit(0.0), len(paths)), F.lit(0)))
    firsts = patterns.select("pattern", "n", F.posexplode_outer("pattern").alias("a", "prediction"))
    later = F.slice("pattern", F.col("a") + 2, F.size("pattern"))
    pairs = firsts.select("a", "prediction", "n", F.posexplode_outer(later).alias("after", "other"))
    return (pairs.where("after IS NOT NULL").groupBy("a", (F.col("a") + F.col("after") + 1).alias("b"))
            .agg(F.sum("n").alias("examples"), F.sum(F.when(F.col("prediction") == F.col("other"), F.col("n")).otherwise(0)).alias("same"))
            .select(F.get(names, F.col("a")).alias("model_a"), F.get(names, F.col("b")).alias("model_b"), "examples",
                    F.coalesce(F.try_divide("same", "examples"), F.lit(0.0)).alias("agreement")))


def confusion(long: DataFrame) -> DataFrame:
    """Examples per model, true label and prediction (cells without examples absent)."""
    return long.groupBy("model_path", "label", "prediction").agg(F.count(F.lit(1)).alias("examples"))


def class_metrics(confusion_df: DataFrame) -> DataFrame:
    """Precision, recall and F1 per model and class (labels seen as truth or prediction);
    a ratio with a zero denominator is 0.0."""
    c = confusion_df
    hits = F.when(F.col("label") == F.col("prediction"), F.col("examples")).otherwise(F.lit(0))
    as_label = c.select("model_path", F.col("label").alias("cls"), hits.alias("hits"),
                        F.col("examples").alias("labelled"), F.lit(0).cast("bigint").alias("predicted"))
    as_pred = c.select("model_path", F.col("prediction").alias("cls"), F.lit(0).cast("bigint").alias("hits"),
                       F.lit(0).cast("bigint").alias("labelled"), F.col("examples").alias("predicted"))
    per = as_label.unionByName(as_pred).groupBy("model_path", "cls").agg(
        F.sum("hits").alias("hits"), F.sum("labelled").alias("labelled"), F.sum("predicted").alias("predicted"))

    def ratio(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    precision = ratio(F.col("hits"), F.col("predicted"))
    recall = ratio(F.col("hits"), F.col("labelled"))
    out = per.select("model_path", F.col("cls").alias("label"), precision.alias("precision"), recall.alias("recall"))
    f1 = ratio(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.withColumn("f1", f1)


def leaderboard(accuracy_df: DataFrame) -> DataFrame:
    """Models ranked by f1, the greater path first among equals; ranks 1..n.

    The input has one row per model, so the single ordered window is small.
    """
    w = Window.orderBy(F.desc("f1"), F.desc("model_path"))
    return accuracy_df.select(F.row_number().over(w).cast("int").alias("rank"), "model_path", "f1")


def best(accuracy_df: DataFrame) -> DataFrame:
    """The one model with the greatest f1 (the greater path on a tie)."""
    return (accuracy_df.orderBy(F.desc("f1"), F.desc("model_path")).limit(1)
            .select(F.col("model_path").alias("best_model"), F.col("f1").alias("f1_score")))
