"""Words that are typical of a subject's posts but that its keywords don't catch.

Each word is judged by the log-likelihood ratio between its counts in the subject's posts
and in all others. Posts are counted once per word and subject, before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from humeur.functions.keywords import text_tokens
from humeur.operators.parallelism import explode_rows
from humeur.operators.subjects import Subject, matched_subject_ids
from humeur.session import stored

LINK = r"(?i)https?://\S*"
EVERY_POST = ""
"""Counted as a word of every post, for the totals; no real word is empty."""


def _cell(seen: Column, row: Column, column: Column, total: Column) -> Column:
    """One cell's part of the ratio; an empty cell adds nothing."""
    return F.when(seen > 0, seen * F.ln(seen * total / (row * column))).otherwise(0.0)


def word_counts(texts: DataFrame, subjects: list[Subject]) -> DataFrame:
    """Posts per word and subject (``subject_id`` null: all posts)."""
    words = F.array_distinct(text_tokens(F.regexp_replace("text", LINK, " ")))
    posts = texts.select(text_tokens(F.col("text")).alias("_tokens"), words.alias("words"))
    found = posts.select(F.concat(F.array(F.lit(EVERY_POST)), "words").alias("words"),
                         F.concat(matched_subject_ids("_tokens", subjects), F.array(F.lit(None).cast("bigint"))).alias("subjects"))
    return (found.select(explode_rows(F.col("words")).alias("word"), "subjects")
            .select("word", explode_rows(F.col("subjects")).alias("subject_id"))
            .groupBy("word", "subject_id").agg(F.count(F.lit(1)).alias("posts")))


def suggest_words(texts: DataFrame, subjects: list[Subject], most: int = 20) -> DataFrame:
    """The ``most`` typical new words of each subject: subject_id, word, posts and score.

    ``texts`` has one row per post. Subjects without keywords match everything and get none.
    """
    subjects = [subject for subject in subjects if subject.keywords]
    counts = stored(word_counts(texts, subjects), "word_counts").withColumn("posts", F.col("posts").cast("double"))
    overall = counts.where("subject_id IS NULL")
    everything = overall.where(F.col("word") == EVERY_POST).first()
    sizes = counts.where(F.col("word") == EVERY_POST).where("subject_id IS NOT NULL").select("subject_id", F.col("posts").alias("matching"))
    joined = (counts.where("subject_id IS NOT NULL").where(F.col("word") != EVERY_POST)
              .join(overall.select("word", F.col("posts").alias("holding")), "word").join(sizes, "subject_id"))
    a, holding, matching, total = F.col("posts"), F.col("holding"), F.col("matching"), F.lit(everything["posts"] if everything else 0.0)
    score = 2 * (_cell(a, holding, matching, total) + _cell(holding - a, holding, total - matching, total)
                 + _cell(matching - a, total - holding, matching, total)
                 + _cell(total - holding - matching + a, total - holding, total - matching, total))
    typical = joined.where(a / matching > holding / total).withColumn("_alone", F.array("word"))
    caught = F.array_contains(matched_subject_ids("_alone", subjects), F.col("subject_id"))
    ranked = typical.where(~caught).select("subject_id", "word", a.cast("bigint").alias("posts"), score.alias("score"))
    order = Window.partitionBy("subject_id").orderBy(F.desc("score"), "word")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).drop("rank")
