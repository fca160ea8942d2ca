"""Apply stored models to posts: the sentiment label of cleaned words, and the
French-or-not verdict of the language model on raw tokens.

Both are narrow projections (hashing and scoring bound into the plan), shared by the
batch queries and the streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from humeur.functions import text as T
from humeur.functions.lexicon import Lexicon
from humeur.operators.features import with_hashed_counts
from humeur.operators.naive_bayes import NaiveBayesParams, predict
from humeur.operators.parallelism import keep_where
from humeur.operators.scoring import with_scores


def with_sentiment(df: DataFrame, lexicon: Lexicon, model: NaiveBayesParams, text: str = "text") -> DataFrame:
    """Add ``sentiment``, the model's label for the cleaned words of ``text``."""
    df = with_scores(df, lexicon, text).withColumn("tokens", T.tokenize_clean(F.col("clean")))
    df = with_hashed_counts(df, "tokens", model.num_features, out="sentiment_features")
    return df.withColumn("sentiment", predict(F.col("sentiment_features"), model))


def with_french_flag(df: DataFrame, model: NaiveBayesParams, text: str = "text", out: str = "is_french") -> DataFrame:
    """Add ``out``: whether the language model classes ``text`` as French, from its raw,
    case-kept white-space tokens (the declared language plays no part)."""
    df = df.withColumn("_raw_tokens", T.tokenize_raw(F.col(text)))
    df = with_hashed_counts(df, "_raw_tokens", model.num_features, out="_language_features")
    flag = predict(F.col("_language_features"), model) == F.lit(1.0)
    return df.withColumn(out, flag).drop("_raw_tokens", "_language_features")


def keep_french(df: DataFrame, model: NaiveBayesParams, text: str = "text") -> DataFrame:
    """Rows whose text the language model classes as French (declared language ignored)."""
    flagged = with_french_flag(df, model, text, "_is_french")
    return keep_where(flagged, F.col("_is_french")).drop("_is_french")
