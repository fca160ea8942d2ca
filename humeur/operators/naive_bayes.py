"""Multinomial Naive Bayes models: fitting, storage rows and prediction.

A stored model is one row of a model registry table: ``model_path``, ``task``,
``saved_at``, ``num_features``, ``smoothing``, ``labels`` (ascending), ``pi`` (log prior
per class) and ``theta`` (per class, the log probability of each bucket).

Fitting uses Spark ML's ``NaiveBayes``. Spark ML numbers classes by position among the
labels present, so the real labels are kept beside the parameters and predictions are
always mapped back to them (a model trained without label 1.0 predicts 0.0 or 2.0).

Prediction does not need a fitted Spark object: a model's parameters are at most
classes x buckets numbers, checked against a bound, and are bound into the plan as
literals. Each class score is ``pi[c]`` plus the count-weighted sum of ``theta[c]`` over
the row's non-empty buckets; the label of the best class wins, ties going to the lowest
class. It is a narrow projection, so it serves batch and streaming alike.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from humeur.functions.sql_literals import double_array

# Largest classes x buckets parameter block bound into a plan.
MAX_PARAMETERS = 2_000_000

REGISTRY_COLUMNS = ("model_path", "task", "saved_at", "num_features", "smoothing", "labels", "pi", "theta")


@dataclass(frozen=True)
class NaiveBayesParams:
    model_path: str
    task: str
    saved_at: datetime | None
    num_features: int
    smoothing: float
    labels: tuple[float, ...]
    pi: tuple[float, ...]
    theta: tuple[tuple[float, ...], ...]

    @classmethod
    def from_row(cls, row) -> NaiveBayesParams:
        params = cls(row["model_path"], row["task"], row["saved_at"], int(row["num_features"]),
                     float(row["smoothing"]), tuple(row["labels"]), tuple(row["pi"]),
                     tuple(tuple(t) for t in row["theta"]))
        params.check()
        return params

    def check(self) -> None:
        if not (len(self.labels) == len(self.pi) == len(self.theta)):
            raise ValueError(f"{self.model_path}: labels, pi and theta disagree in size")
        if any(len(t) != self.num_features for t in self.theta):
            raise ValueError(f"{self.model_path}: theta rows must have num_features entries")
        if len(self.labels) * self.num_features > MAX_PARAMETERS:
            raise ValueError(f"{self.model_path}: too many parameters to bind into a plan")

    def as_row(self) -> dict:
        return {"model_path": self.model_path, "task": self.task, "saved_at": self.saved_at,
                "num_features": self.num_features, "smoothing": self.smoothing,
                "labels": list(self.labels), "pi": list(self.pi), "theta": [list(t) for t in self.theta]}


def latest_model(model_store: DataFrame, task: str) -> NaiveBayesParams:
    """The ``task`` model with the latest ``saved_at`` (greatest path on a tie)."""
    rows = (model_store.where(F.col("task") == task).select(*REGISTRY_COLUMNS)
            .orderBy(F.desc_nulls_last("saved_at"), F.desc("model_path")).limit(1).collect())
    if not rows:
        raise LookupError(f"no {task} model in the registry")
    return NaiveBayesParams.from_row(rows[0])


def class_scores(features: Column, model: NaiveBayesParams) -> Column:
    """``array<double>``: per class, pi plus the count-weighted log probabilities."""
    scores = []
    for c, theta_c in enumerate(model.theta):
        theta = double_array(theta_c)
        dot = F.aggregate(features, F.lit(0.0),
                          lambda acc, f: acc + f["count"] * F.element_at(theta, f["bucket"] + 1))
        scores.append(dot + F.lit(float(model.pi[c])))
    return F.array(*scores)


def predict(features: Column, model: NaiveBayesParams) -> Column:
    """The predicted label (a value of ``model.labels``); ties go to the lowest class."""
    scores = class_scores(features, model)
    best = F.array_position(scores, F.array_max(scores))
    labels = double_array(model.labels)
    return F.element_at(labels, best.cast("int"))


def predictions(features: Column, models: Column) -> Column:
    """``array<struct<model_path, prediction>>``: what each of ``models`` predicts.

    ``models`` is an array of structs with the parameters of a model each; ``features`` maps
    bucket counts to features. Scores and ties are those of ``predict``.
    """
    def scored(known: Column, m: Column) -> Column:
        counts = F.element_at(known, m["num_features"])
        scores = F.transform(m["theta"], lambda theta, c: F.get(m["pi"], c) + F.aggregate(
            counts, F.lit(0.0), lambda acc, f: acc + f["count"] * F.element_at(theta, f["bucket"] + 1)))
        return F.struct(m["model_path"].alias("model_path"), m["labels"].alias("labels"), scores.alias("scores"))

    # As elements of an array, features and models are computed once a row, not once a model.
    inputs = F.array(F.struct(features.alias("features"), models.alias("models")))
    found = F.flatten(F.transform(inputs, lambda row: F.transform(row["models"], lambda m: scored(row["features"], m))))
    return F.transform(found, lambda m: F.struct(
        m["model_path"].alias("model_path"),
        F.element_at(m["labels"], F.array_position(m["scores"], F.array_max(m["scores"])).cast("int")).alias("prediction")))


def fit(examples: DataFrame, features: str, label: str, num_features: int, smoothing: float = 1.0,
        model_path: str = "", task: str = "sentiment", saved_at: datetime | None = None
        ) -> tuple[NaiveBayesModel, NaiveBayesParams]:
    """Fit multinomial Naive Bayes on every example (``features`` a Spark ML vector).

    Returns the Spark ML model and its parameters with the real class labels.
    """
    # Fitting and listing the labels both read the examples: compute them once.
    examples = examples.select(features, label).persist()
    try:
        model = NaiveBayes(featuresCol=features, labelCol=label, smoothing=smoothing,
                           modelType="multinomial").fit(examples)
        labels = tuple(sorted(r[0] for r in examples.select(label).distinct().collect()))
    finally:
        examples.unpersist()
    if len(labels) != model.numClasses:
        raise ValueError("class count of the fitted model disagrees with the labels present")
    theta = model.theta.toArray()
    params = NaiveBayesParams(model_path, task, saved_at, num_features, smoothing, labels,
                              tuple(float(x) for x in model.pi.toArray()),
                              tuple(tuple(float(x) for x in row) for row in theta))
    params.check()
    return model, params
