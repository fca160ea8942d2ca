"""Physical plans: cleaning and scoring stay in the JVM and shuffle nothing by key."""

import re

from humeur.functions.unicode import jvm_nfc_available
from humeur.operators.features import with_hashed_counts
from humeur.plans import models, subjects, text

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_and_scoring_have_no_python_and_no_keyed_shuffle(spark, small):
    for df in (text.clean_text(spark, small), text.weak_label(spark, small), models.predict_sentiment(spark, small)):
        plan = _plan(df)
        assert not PYTHON_NODES.search(plan)
        assert "hashpartitioning" not in plan


def test_subject_matching_runs_in_the_jvm(spark, small):
    if not jvm_nfc_available():
        return
    plan = _plan(subjects.filter_keywords(spark, small))
    assert not PYTHON_NODES.search(plan)
    assert "hashpartitioning" not in plan


def test_top_k_is_limited_before_the_shuffle(spark, small):
    plan = _plan(text.top_tokens_by_label(spark, small))
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(text.weak_label(spark, small).select("id", "label"))
    read = re.findall(r"ReadSchema: [^\n]*", plan)
    assert read and all("hashtagEntities" not in r and "place" not in r for r in read)


def test_changes_of_opinion_score_the_archive_once(spark, small):
    plan = _plan(models.opinion_shift(spark, small))
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_features_cost_no_more_with_more_buckets(spark):
    """Nothing works through all buckets of a model for each text."""
    texts = spark.createDataFrame([(1, ["a", "b", "a"]), (2, []), (3, None), (4, [""])], "id int, tokens array<string>")
    features = with_hashed_counts(texts, "tokens", 1000)
    assert "lambda" not in _plan(features)
    got = {row["id"]: [tuple(pair) for pair in row["features"]] for row in features.collect()}
    assert got[2] == got[3] == [] and sorted(count for _, count in got[1]) == [1.0, 2.0] and len(got[4]) == 1
    assert got[1] == sorted(got[1])
