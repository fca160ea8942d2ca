"""Alert when a tracked subject draws far more posts in a day than in the week before.

Streaming state keeps, for each post, the subjects and day it was last counted under. When a
later line of the post arrives, only the difference goes on: what no longer holds is taken
back, what is new is added. Each micro-batch adds these changes to the running totals per
subject and day, which are small, and publishes the alerts that they raise, correct or
withdraw. A replayed micro-batch starts from the same state and the same totals, so it
writes the same rows again, and readers take one copy.

The totals are dealt out by subject, to one task per thousand subjects. Each task adds them up
once, so its memory does not depend on how many partitions the posts are spread over.

The state holds every post ever seen, since a correction may come at any time, so the job keeps
it on disk, in the RocksDB state store. Tasks read and write one post's state at a time, as plain
rows: most posts come once, and a pandas frame for each would cost far more than the work on it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.utils import AnalysisException

from humeur.functions.keywords import text_tokens
from humeur.functions.times import parse_created_at, utc_day
from humeur.operators.subjects import Subject, matched_subject_ids
from humeur.session import state_on_disk
from humeur.sources.feed import with_parsed
from humeur.streaming.common import AVAILABLE_NOW, Trigger, run_until_done, write_batch

FACTOR = 2.0
WEEK = 7
SUBJECTS_PER_TASK = 1000
COUNTED = "offset bigint, partition int, day int, subjects string"
CHANGE = "subject_id bigint, day int, change int"
TOTALS = "subject_id bigint, day int, posts bigint, batch_id bigint"
ALERT = "subject_id bigint, day int, posts bigint, baseline double, raised boolean, batch_id bigint"


def counted_lines(feed: DataFrame, subjects: list[Subject]) -> DataFrame:
    """Per valid line: post id, place in the feed, UTC day (days since 1970; null without a
    time) and the matched subjects' ids, joined by commas."""
    valid = with_parsed(feed).where("valid").select(
        F.col("post.id").alias("id"), "offset", F.col("partition").cast("int"),
        F.unix_date(utc_day(parse_created_at(F.col("post.createdAt")))).alias("day"),
        text_tokens(F.col("post.text")).alias("_tokens"))
    matched = matched_subject_ids("_tokens", subjects).cast("array<string>")
    return valid.select("id", "offset", "partition", "day", F.array_join(matched, ",").alias("subjects"))


def _entries(day: int | None, subjects: str | None) -> set[tuple[int, int]]:
    return {(int(subject), day) for subject in subjects.split(",")} if subjects and day is not None else set()


class CorrectCounts(StatefulProcessor):
    """What a post's new lines change in the counts; the line of the greatest offset holds."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._counted = handle.getValueState("counted", COUNTED)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        before = self._counted.get() or (-1, -1, None, None)
        latest = before
        for row in rows:
            if row["offset"] is not None and (row["offset"], row["partition"]) > latest[:2]:
                latest = (row["offset"], row["partition"], row["day"], row["subjects"])
        if latest is before:
            return
        self._counted.update(latest)
        old, new = _entries(*before[2:]), _entries(*latest[2:])
        for entries, change in ((old - new, -1), (new - old, 1)):
            for subject_id, day in entries:
                yield Row(subject_id=subject_id, day=day, change=change)

    def close(self) -> None:
        pass


def surges(totals: DataFrame, factor: float = FACTOR) -> DataFrame:
    """Subject, day, ``posts`` and ``baseline`` (daily mean of the seven days before) where
    the posts exceed ``factor`` times the baseline, from a subject's eighth day on."""
    subject = Window.partitionBy("subject_id")
    week = subject.orderBy("day").rangeBetween(-WEEK, -1)
    counted = totals.where("posts > 0").select(
        "subject_id", "day", "posts", (F.coalesce(F.sum("posts").over(week), F.lit(0)) / F.lit(float(WEEK))).alias("baseline"),
        F.min("day").over(subject).alias("first"))
    return counted.where((F.col("day") >= F.col("first") + WEEK) & (F.col("posts") > factor * F.col("baseline"))).drop("first")


def _written(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def totals_until(spark: SparkSession, out_dir: str, batch_id: int | None = None, tasks: int = 1) -> DataFrame:
    """Posts per subject and day after all micro-batches, or those before ``batch_id``, dealt
    out to ``tasks`` tasks by subject."""
    written = _written(spark, f"{out_dir}/totals", TOTALS)
    if batch_id is not None:
        written = written.where(F.col("batch_id") < batch_id)
    newest = written.agg(F.max("batch_id")).first()[0]
    totals = written.where(F.col("batch_id") == F.lit(newest)).select("subject_id", "day", "posts")
    return totals.repartition(tasks, "subject_id").distinct()


def run_surge_alerts(stream: DataFrame, subjects: list[Subject], out_dir: str, checkpoint: str,
                     factor: float = FACTOR, trigger: Trigger = AVAILABLE_NOW) -> None:
    """Keep ``<out>/totals`` and ``<out>/alerts`` up to date while the stream runs.

    Messages in ``alerts`` are raised (new, or with other numbers) or withdrawn.
    """
    changes = counted_lines(stream, subjects).groupBy("id").transformWithState(CorrectCounts(), CHANGE, "update", "none")
    tasks = math.ceil(max(1, len(subjects)) / SUBJECTS_PER_TASK)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = totals_until(spark, out_dir, batch_id, tasks)
        changed = batch.groupBy("subject_id", "day").agg(F.sum("change").alias("posts"))  # the only use of the batch
        now = before.unionByName(changed).repartition(tasks, "subject_id").groupBy("subject_id", "day").agg(F.sum("posts").alias("posts"))
        write_batch(now, f"{out_dir}/totals", batch_id)
        old = surges(before, factor).select("subject_id", "day", F.struct("posts", "baseline").alias("old"))
        new = surges(totals_until(spark, out_dir, batch_id + 1, tasks), factor).select(
            "subject_id", "day", F.struct("posts", "baseline").alias("new"))
        messages = old.join(new, ["subject_id", "day"], "full").where(~F.col("old").eqNullSafe(F.col("new"))).select(
            "subject_id", "day", "new.posts", "new.baseline", F.col("new").isNotNull().alias("raised"))
        write_batch(messages.repartition(tasks, "subject_id"), f"{out_dir}/alerts", batch_id)

    writer = changes.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    with state_on_disk(stream.sparkSession):
        query = trigger.apply(writer).start()
    run_until_done(query)


def current_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts that hold: subject_id, day, posts and baseline."""
    messages = _written(spark, f"{out_dir}/alerts", ALERT)
    newest = messages.groupBy("subject_id", "day").agg(
        F.max_by(F.struct("posts", "baseline", "raised"), "batch_id").alias("last"))
    return newest.where("last.raised").select("subject_id", F.date_from_unix_date("day").alias("day"), "last.posts", "last.baseline")
