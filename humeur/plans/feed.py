"""Batch views of the raw feed: rejected lines by reason and per-window line counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from humeur.sources.feed import line_is_valid, reject_reason, with_parsed
from humeur.sources.tables import read_table


# Reference SQL (DuckDB dialect). A line is valid when it parses to an object whose id is
# an integer that fits a 64-bit signed integer.
VALID_LINE_SQL = """(coalesce(json_type(try(value::JSON)) = 'OBJECT', false)
  AND coalesce(json_type(try(value::JSON) -> 'id') IN ('BIGINT', 'UBIGINT'), false)
  AND try(CAST(try(value::JSON) ->> 'id' AS BIGINT)) IS NOT NULL)"""

BATCH_COUNTS_SQL = f"""
SELECT to_timestamp(floor(epoch_us(received_at) / 10000000) * 10) AS window_start, count(*) AS lines,
       count(*) FILTER (WHERE {VALID_LINE_SQL}) AS valid,
       count(*) - count(*) FILTER (WHERE {VALID_LINE_SQL}) AS invalid
FROM tweet_feed GROUP BY 1
"""

REJECT_REPORT_SQL = f"""
SELECT reason, count(*) AS lines FROM (
  SELECT CASE WHEN regexp_matches(value, '^\\s*$') THEN 'empty'
              WHEN NOT coalesce(try(json_valid(value)), false) THEN 'malformed'
              WHEN json_type(try(value::JSON)) <> 'OBJECT' THEN 'not_object'
              ELSE 'missing_id' END AS reason
  FROM tweet_feed WHERE NOT coalesce({VALID_LINE_SQL}, false))
GROUP BY reason
"""


def reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines that cannot be ingested, counted by their first failing reason."""
    feed = with_parsed(read_table(spark, tables_dir, "tweet_feed").select("value"))
    reasons = feed.where(~F.col("valid")).select(reject_reason(F.col("value")).alias("reason"))
    return reasons.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))


def batch_counts(spark: SparkSession, tables_dir: str, seconds: int = 10) -> DataFrame:
    """Received, valid and rejected lines per epoch-aligned window of arrival time."""
    feed = read_table(spark, tables_dir, "tweet_feed").select(
        "received_at", line_is_valid(F.col("value")).alias("valid"))
    window = F.window("received_at", f"{seconds} seconds")
    counts = feed.groupBy(window.alias("w")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("valid")).alias("valid"))
    return counts.select(F.col("w.start").alias("window_start"), "lines", "valid",
                         (F.col("lines") - F.col("valid")).alias("invalid"))
