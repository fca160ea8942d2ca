"""Track one subject on the live feed.

Per micro-batch (10 seconds of arrivals by default), the parsed batch is persisted once
and fanned out to:

* ``archive`` — every valid matching post, flattened, latest delivery per id winning;
* ``raw`` — every valid matching line, republished unchanged with the subject added;
* ``scored`` — matching lines with scoreable text that the language model classes as
  French, published with the subject and the sentiment model's label;
* ``rejects`` — invalid lines with their reason;
* ``metrics`` — lines received, valid, matching and scored in the batch.

Empty batches write nothing. Topic outputs keep the feed offset, so a replayed batch can
be recognised; the archive is resolved by offset on read.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from humeur.functions.json import add_members
from humeur.functions.keywords import subject_matches, text_tokens
from humeur.functions.lexicon import Lexicon
from humeur.functions.text import has_text
from humeur.operators.classify import keep_french, with_sentiment
from humeur.operators.naive_bayes import NaiveBayesParams
from humeur.operators.parallelism import keep_where
from humeur.operators.subjects import Subject
from humeur.sources.feed import with_parsed
from humeur.streaming.common import (AVAILABLE_NOW, TopicSink, Trigger, now_utc, one_per_line, read_output,
                                     run_until_done, start, write_batch)
from humeur.streaming.feed_jobs import archive_rows, rejects, valid_posts

OUTPUTS = ("archive", "raw", "scored", "rejects", "metrics")
MESSAGE_SCHEMA = "partition int, offset bigint, key string, value string"


@dataclass(frozen=True)
class TrackingSetup:
    subject: Subject
    lexicon: Lexicon
    language_model: NaiveBayesParams
    sentiment_model: NaiveBayesParams
    outputs: tuple[str, ...] = OUTPUTS
    # Topic sinks; by default the raw and scored topics are folders under the output.
    raw_topic: TopicSink | None = None
    scored_topic: TopicSink | None = None


def matching_lines(parsed: DataFrame, subject: Subject) -> DataFrame:
    """Valid lines whose post text matches the subject's keywords."""
    valid = parsed.where(F.col("valid")).withColumn("_tokens", text_tokens(F.col("post.text")))
    return keep_where(valid, subject_matches("_tokens", subject.keywords)).drop("_tokens")


def raw_messages(lines: DataFrame, subject: Subject) -> DataFrame:
    """(partition, offset, key, value): each line's JSON with a ``subject`` member added."""
    value = add_members(F.col("value"), {"subject": F.lit(subject.subject)})
    return lines.select("partition", "offset", F.lit(None).cast("string").alias("key"), value.alias("value"))


def scored_messages(lines: DataFrame, setup: TrackingSetup) -> DataFrame:
    """(partition, offset, key, value) for French lines with scoreable text, with ``subject`` and
    ``sentiment`` members added."""
    texts = lines.select("partition", "offset", "value", F.col("post.text").alias("text")).where(has_text(F.col("text")))
    french = keep_french(texts, setup.language_model)
    scored = with_sentiment(french, setup.lexicon, setup.sentiment_model)
    value = add_members(F.col("value"), {"subject": F.lit(setup.subject.subject), "sentiment": F.col("sentiment")})
    return scored.select("partition", "offset", F.lit(None).cast("string").alias("key"), value.alias("value"))


def handle_batch(batch: DataFrame, batch_id: int, setup: TrackingSetup, out_dir: str) -> None:
    spark = batch.sparkSession
    parsed = with_parsed(batch).persist()
    try:
        # The only read of the batch: all that follows takes the lines that this count has kept.
        totals = parsed.agg(F.count(F.lit(1)).alias("received"), F.count_if(F.col("valid")).alias("valid")).first()
        if not totals["received"]:
            return
        matching = matching_lines(parsed, setup.subject).persist()
        counts = {"batch_id": batch_id}
        if "archive" in setup.outputs:
            write_batch(archive_rows(valid_posts(matching), batch_id, now_utc()), f"{out_dir}/archive", batch_id)
        if "raw" in setup.outputs:
            sink = setup.raw_topic or TopicSink(folder=f"{out_dir}/raw")
            sink.publish(raw_messages(matching, setup.subject), batch_id)
        if "scored" in setup.outputs:
            observed = Observation(f"scored_{batch_id}")
            scored = scored_messages(matching, setup).observe(observed, F.count(F.lit(1)).alias("scored"))
            (setup.scored_topic or TopicSink(folder=f"{out_dir}/scored")).publish(scored, batch_id)
            counts["scored"] = observed.get["scored"]
        if "rejects" in setup.outputs:
            write_batch(rejects(parsed), f"{out_dir}/rejects", batch_id)
        if "metrics" in setup.outputs:
            counts.update(received=totals["received"], valid=totals["valid"], matching=matching.count())
            metrics = spark.createDataFrame(
                [(counts["received"], counts["valid"], counts["matching"], counts.get("scored"))],
                "received bigint, valid bigint, matching bigint, scored bigint")
            write_batch(metrics.withColumn("written_at", now_utc()), f"{out_dir}/metrics", batch_id)
        matching.unpersist()
    finally:
        parsed.unpersist()


def run_tracking(stream: DataFrame, setup: TrackingSetup, out_dir: str, checkpoint: str,
                 trigger: Trigger = AVAILABLE_NOW, should_stop: Callable[[], bool] = lambda: False) -> None:
    """Run the tracking job on ``stream`` until it ends, or with a processing-time trigger
    until ``should_stop()`` turns true."""
    query = start(stream, lambda df, batch_id: handle_batch(df, batch_id, setup, out_dir), checkpoint, trigger,
                  name=None)
    run_until_done(query, should_stop)


def read_messages(spark: SparkSession, topic_dir: str) -> DataFrame:
    """The messages of a topic folder, one per feed line."""
    return one_per_line(read_output(spark, topic_dir)).select("partition", "offset", "key", "value")
