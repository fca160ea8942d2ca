"""Opinion over time from the live feed: French posts per subject, hour and sentiment.

``run_opinion`` appends, for every valid feed line, the post id, the line's place in the
feed, the subjects its text matches, its UTC hour of creation and its sentiment (null when
the text is not scoreable or not French) to a line log. ``opinion_counts`` resolves each
post's latest line on read with a partially aggregated group-by, so lines that arrive late
or twice change nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from humeur.functions.keywords import text_tokens
from humeur.functions.lexicon import Lexicon
from humeur.functions.text import has_text
from humeur.functions.times import parse_created_at, utc_hour
from humeur.operators.archive import latest_by
from humeur.operators.classify import with_french_flag, with_sentiment
from humeur.operators.naive_bayes import NaiveBayesParams
from humeur.operators.subjects import Subject, matched_subject_ids
from humeur.sources.feed import with_parsed
from humeur.sources.growing import GrowingTable
from humeur.streaming.common import AVAILABLE_NOW, LINE_ORDER, Trigger, run_until_done, start, write_batch
from humeur.streaming.feed_jobs import latest_lines


def opinion_rows(batch: DataFrame, subjects: list[Subject], lexicon: Lexicon,
                 language: NaiveBayesParams, sentiment: NaiveBayesParams) -> DataFrame:
    """(id, partition, offset, subject_ids, hour_start, sentiment) for every valid line of a batch.

    One narrow pass: lines that are not scoreable French text carry a null text into the
    sentiment step, so they cost nothing there and get a null sentiment."""
    valid = with_parsed(batch).where(F.col("valid")).select(
        "partition", "offset", F.col("post.id").alias("id"), F.col("post.text").alias("text"),
        utc_hour(parse_created_at(F.col("post.createdAt"))).alias("hour_start"))
    tagged = (valid.withColumn("_tokens", text_tokens(F.col("text")))
              .withColumn("subject_ids", matched_subject_ids("_tokens", subjects)).drop("_tokens"))
    flagged = with_french_flag(tagged.withColumn("_text", F.when(has_text(F.col("text")), F.col("text"))),
                               language, "_text")
    flagged = flagged.withColumn("_scored_text", F.when(F.col("is_french"), F.col("_text")))
    scored = with_sentiment(flagged, lexicon, sentiment, "_scored_text")
    return scored.select("id", "partition", "offset", "subject_ids", "hour_start",
                         F.when(F.col("_scored_text").isNotNull(), F.col("sentiment")).alias("sentiment"))


def run_opinion(stream: DataFrame, subjects: list[Subject], lexicon: Lexicon, language: NaiveBayesParams,
                sentiment: NaiveBayesParams, log_dir: str, checkpoint: str, trigger: Trigger = AVAILABLE_NOW) -> None:
    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        write_batch(opinion_rows(batch, subjects, lexicon, language, sentiment), log_dir, batch_id)
    run_until_done(start(stream, handle, checkpoint, trigger))


def compact_opinion_log(spark: SparkSession, log_dir: str) -> None:
    """Store one line per post in the log."""
    GrowingTable(spark, log_dir).compact(latest_lines)


def opinion_counts(spark: SparkSession, log_dir: str) -> DataFrame:
    """Posts per subject, UTC hour and sentiment, each post counted from its latest line."""
    log = GrowingTable(spark, log_dir).read()
    latest = latest_by(log, "id", LINE_ORDER, ["subject_ids", "hour_start", "sentiment"])
    kept = latest.where(F.col("hour_start").isNotNull() & F.col("sentiment").isNotNull())
    return (kept.select(F.explode("subject_ids").alias("subject_id"), "hour_start", "sentiment")
            .groupBy("subject_id", "hour_start", "sentiment").agg(F.count(F.lit(1)).alias("posts")))
