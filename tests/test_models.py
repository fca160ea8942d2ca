"""Naive Bayes parameters, predictions and model comparison."""

import math
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from humeur.operators import evaluation as E
from humeur.operators.features import with_hashed_counts
from humeur.operators.naive_bayes import NaiveBayesParams, fit, predict
from humeur.plans import models as Q
from humeur.sources.registry import load_spark_model, read_registry, save_model
from tests import oracle
from tests.helpers import lexicon, rows


def test_missing_class_maps_back_to_labels(spark):
    # made-up examples for the test
    df = spark.createDataFrame([(0.0, ["bad", "sad"]), (2.0, ["good", "joy"]), (2.0, ["good"])],
                               "label double, tokens array<string>")
    from humeur.operators.features import hash_vector
    vec = hash_vector(df, "tokens", 250, "features")
    model, params = fit(vec, "features", "label", 250)
    assert params.labels == (0.0, 2.0)
    assert params.pi[0] == pytest.approx(math.log(2 / 5)) and params.pi[1] == pytest.approx(math.log(3 / 5))
    good = oracle.murmur3_bucket("good", 250)
    assert params.theta[1][good] == pytest.approx(math.log(3 / 253))
    preds = with_hashed_counts(df, "tokens", 250).select(predict(F.col("features"), params).alias("p")).collect()
    assert [r["p"] for r in preds] == [0.0, 2.0, 2.0]


def test_saved_model_reloads_with_same_predictions(spark, small, tmp_path):
    examples = Q.archive_examples(spark, small)
    from humeur.operators.features import hash_vector
    vec = hash_vector(examples, "tokens", 250, "features")
    model, params = fit(vec, "features", "label", 250)
    saved = save_model(spark, model, params, str(tmp_path / "registry"), clock=lambda: 1_800_000_000)
    assert saved.model_path.endswith("/sentiment_1800000000")
    stored = NaiveBayesParams.from_row(read_registry(spark, str(tmp_path / "registry")).first())
    assert stored.labels == params.labels and stored.num_features == 250 and stored.smoothing == 1.0
    reloaded = load_spark_model(saved.model_path)
    scored = reloaded.transform(with_hashed_counts(vec, "tokens", 250, out="pairs"))
    labels = F.array(*[F.lit(x) for x in params.labels])
    mismatch = scored.where(F.element_at(labels, F.col("prediction").cast("int") + 1) != predict(F.col("pairs"), stored))
    assert mismatch.count() == 0


def test_training_parameters_closed_form(spark, small):
    out = Q.train_sentiment_model(spark, small)
    lex = lexicon(small)
    current = {}
    from tests.test_feed_archive import _expected_resolution
    for i, cells in _expected_resolution(small).items():
        if cells[3] is not None:
            current[i] = cells[3]
    n_c, t_cb = Counter(), Counter()
    for text in current.values():
        c, _, _ = oracle.clean(text, lex)
        lab = oracle.label(oracle.score(text, lex))
        n_c[lab] += 1
        for b, n in oracle.bucket_counts(oracle.tokens(c), 250).items():
            t_cb[(lab, b)] += n
    N, C = sum(n_c.values()), len(n_c)
    got = {(r["label"], r["bucket"]): (r["log_prior"], r["log_prob"]) for r in out.collect()}
    assert len(got) == C * 250
    for lab in n_c:
        T = sum(v for (l, _), v in t_cb.items() if l == lab)
        for b in range(250):
            prior, prob = got[(lab, b)]
            assert prior == pytest.approx(math.log((n_c[lab] + 1) / (N + C)))
            assert prob == pytest.approx(math.log((t_cb[(lab, b)] + 1) / (T + 250)))


def test_predict_sentiment_matches_stored_model(spark, small):
    lex = lexicon(small)
    store = sorted((r for r in rows(small, "model_store") if r["task"] == "sentiment"), key=lambda r: r["saved_at"])[-1]
    expected = Counter()
    for r in rows(small, "tweets"):
        if r["text"] is None or not r["text"] >= " ":
            continue
        c, _, _ = oracle.clean(r["text"], lex)
        counts = oracle.bucket_counts(oracle.tokens(c), store["num_features"])
        expected[(r["id"], oracle.nb_predict(counts, store["labels"], store["pi"], store["theta"]))] += 1
    got = Counter((r["id"], r["sentiment"]) for r in Q.predict_sentiment(spark, small).collect())
    assert got == expected


def test_filter_language_matches_stored_model(spark, small):
    import re
    store = sorted((r for r in rows(small, "model_store") if r["task"] == "language"), key=lambda r: r["saved_at"])[-1]
    expected = Counter()
    for r in rows(small, "tweets"):
        if r["text"] is None:
            continue
        toks = [t for t in re.split(r"[ \t\n\x0b\x0c\r]", r["text"]) if t]
        counts = oracle.bucket_counts(toks, store["num_features"])
        if oracle.nb_predict(counts, store["labels"], store["pi"], store["theta"]) == 1.0:
            expected[(r["id"], r["text"])] += 1
    assert Counter(tuple(r) for r in Q.filter_language(spark, small).collect()) == expected


def test_metrics_fixtures(spark):
    long = spark.createDataFrame([("m", 1, 0.0, 0.0), ("m", 2, 0.0, 0.0), ("m", 3, 0.0, 1.0), ("m", 4, 1.0, 1.0),
                                  ("m", 5, 2.0, 1.0)], "model_path string, id long, label double, prediction double")
    per = {r["label"]: r for r in E.class_metrics(E.confusion(long)).collect()}
    assert per[0.0]["precision"] == 1.0 and per[0.0]["recall"] == pytest.approx(2 / 3)
    assert per[2.0]["precision"] == 0.0 and per[2.0]["f1"] == 0.0
    acc = spark.createDataFrame([("a", 0.5), ("b", 0.7), ("c", 0.7)], "model_path string, f1 double")
    assert E.best(acc).first()["best_model"] == "c"
    assert [r["model_path"] for r in E.leaderboard(acc).orderBy("rank").collect()] == ["c", "b", "a"]


def test_model_comparison_is_consistent(spark, small):
    acc = {r["model_path"]: r for r in Q.model_accuracy(spark, small).collect()}
    conf = Q.confusion_matrix(spark, small).collect()
    for path, r in acc.items():
        cells = [c for c in conf if c["model_path"] == path]
        assert sum(c["examples"] for c in cells) == r["examples"]
        assert sum(c["examples"] for c in cells if c["label"] == c["prediction"]) == r["correct"]
    agree = Q.model_agreement(spark, small).collect()
    n = len(acc)
    assert len(agree) == n * (n - 1) // 2
    dup = [r for r in agree if r["agreement"] == 1.0]
    assert dup, "two stored models with equal parameters must agree everywhere"
    best = Q.select_best_model(spark, small).first()
    top = max(acc.values(), key=lambda r: (r["f1"], r["model_path"]))
    assert best["best_model"] == top["model_path"] and best["f1_score"] == top["f1"]


def test_select_best_model_needs_models(spark, small, tmp_path):
    folder = tmp_path / "tables"
    folder.mkdir()
    for table in Path(small).iterdir():
        if table.name != "model_store.parquet":
            (folder / table.name).symlink_to(table)
    empty = spark.read.parquet(f"{small}/model_store.parquet").where("task = 'language'")
    empty.write.parquet(str(folder / "model_store.parquet"))
    with pytest.raises(LookupError):
        Q.select_best_model(spark, str(folder))


def test_models_in_groups(spark, small):
    store = Q.model_store(spark, small).where("task = 'sentiment'")
    examples = Q.archive_examples(spark, small).limit(200).persist()
    whole = Counter(map(tuple, E.long_predictions(E.with_predictions(examples, store)).collect()))
    grouped = E.with_predictions(examples, store, at_once=2)
    assert Counter(map(tuple, E.long_predictions(grouped).collect())) == whole
    by_model = {}
    for path, post, _, prediction in whole:
        by_model.setdefault(path, {})[post] = prediction
    expected = {(a, b): sum(by_model[a][k] == by_model[b][k] for k in by_model[a]) / len(by_model[a])
                for a in by_model for b in by_model if a < b}
    found = {(row["model_a"], row["model_b"]): row["agreement"] for row in E.agreement(grouped, store).collect()}
    assert found == pytest.approx(expected)
    none = E.with_predictions(examples.limit(0), store)
    assert {tuple(row)[2:] for row in E.agreement(none, store).collect()} == {(0, 0.0)}
    assert {(row["examples"], row["f1"]) for row in E.accuracy(none, store).collect()} == {(0, 0.0)}
    assert E.long_predictions(E.with_predictions(examples, store.limit(0))).count() == 0
    examples.unpersist()


def test_models_with_broken_parameters_are_refused(spark, small):
    store = Q.model_store(spark, small).withColumn("pi", F.slice("pi", 1, 1))
    with pytest.raises(ValueError, match="disagree in size"):
        E.model_names(store)
