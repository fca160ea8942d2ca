"""Streaming jobs: stream equals batch, replays and restarts change nothing."""

import json
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import Window
from pyspark.sql import functions as F
from tests import oracle
from tests.helpers import rows


def _split_feed(spark, folder, parts):
    """The feed landed as ``parts`` files by offset range, in a new folder."""
    out = tempfile.mkdtemp(prefix="feed-", dir=tempfile.gettempdir())
    feed = spark.read.parquet(f"{folder}/tweet_feed.parquet")
    n = feed.count()
    step = n // parts + 1
    ordered = feed.withColumn("part", (F.row_number().over(Window.orderBy("offset")) - 1) / step)
    for p in range(parts):
        ordered.where(F.floor("part") == p).drop("part").coalesce(1).write.parquet(f"{out}/part{p}")
    return out


def _expected_archive(folder):
    latest = {}
    for r in rows(folder, "tweet_feed"):
        if oracle.feed_reason(r["value"]) is None:
            i = json.loads(r["value"])["id"]
            if i not in latest or r["offset"] > latest[i][0]:
                latest[i] = (r["offset"], r["value"])
    return latest


def test_subject_with_quotes_is_escaped(spark):
    from humeur.functions.json import add_members
    # made-up feed values for the test
    df = spark.createDataFrame([('{"id":1,"x":{"a":[1]}}  \r',), ("{}",), (" { } ",)], "value string")
    out = [json.loads(r[0]) for r in df.select(add_members(F.col("value"), {"subject": F.lit('le "grand" débat'),
                                                                             "sentiment": F.lit(2.0)})).collect()]
    assert out[0] == {"id": 1, "x": {"a": [1]}, "subject": 'le "grand" débat', "sentiment": 2.0}
    assert out[1] == out[2] == {"subject": 'le "grand" débat', "sentiment": 2.0}


def _lines(spark, rows):
    return spark.createDataFrame([(o, datetime.fromtimestamp(second, timezone.utc), json.dumps({"id": i})) for o, second, i in rows],
                                 "offset bigint, received_at timestamp, value string").coalesce(1)
