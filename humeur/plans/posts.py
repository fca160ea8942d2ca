"""Per-post record queries over landed posts: archive cells, places, JSON round trip,
delivery statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from humeur.functions import posts as P
from humeur.functions.text import has_text
from humeur.functions.times import parse_created_at, whole_seconds_between
from humeur.plans import common
from humeur.sources.schema import POST_FIELDS


# Reference SQL (DuckDB dialect) for queries whose result plain SQL states exactly; the
# tests compare each query with its statement.

def _entity_expr(column: str, field: str) -> str:
    return (f"CASE WHEN {column} IS NULL OR len({column}) = 0 THEN 'NAN' ELSE "
            f"array_to_string(list_transform({column}, lambda e: coalesce(e.{field}, '')), ';') END")


def _entity_sql(column: str, field: str, name: str) -> str:
    return f"SELECT id, {_entity_expr(column, field)} AS {name} FROM tweets"


def _fill_expr(value: str) -> str:
    return f"CASE WHEN {value} IS NULL OR {value} = '' THEN 'NAN' ELSE {value} END"


def _point_expr(point: str, index: str) -> str:
    return (f"'Latitude_' || {index} || ' :' || coalesce(CAST({point}.latitude AS VARCHAR), 'null') || "
            f"',Longitude_' || {index} || ' :' || coalesce(CAST({point}.longitude AS VARCHAR), 'null')")


# Point 0 of the first ring, then points 1.. of every ring (list indices are 1-based).
_RINGS = 'place."boundingBoxCoordinates"'
_BOX_EXPR = (
    "coalesce(nullif(array_to_string(list_concat("
    f"CASE WHEN len(coalesce({_RINGS}[1], [])) > 0 THEN [{_point_expr(_RINGS + '[1][1]', '0')}] ELSE [] END, "
    f"flatten(list_transform(coalesce({_RINGS}, []), lambda r: list_transform(coalesce(r, [])[2:], "
    f"lambda p, i: {_point_expr('p', 'i')})))), ';'), ''), 'NAN')")

FORMAT_BOUNDING_BOX_SQL = f"SELECT id, {_BOX_EXPR} AS box FROM tweets"
_BOX_TYPE = 'place."boundingBoxType"'


def places_sql(source: str) -> str:
    """Reference SQL of the place row of each post of ``source`` (a table or subquery)."""
    return (f'SELECT id, {_fill_expr(_BOX_TYPE)} AS "boundingBoxType", '
            f'{_BOX_EXPR} AS "boundingBoxCoordinates" FROM {source}')


def flatten_sql(source: str) -> str:
    """Reference SQL of the archive cells of each post of ``source``."""
    return f"""
SELECT id,
  {_fill_expr('"createdAt"')} AS "createdAt", {_fill_expr('source')} AS source, {_fill_expr('lang')} AS lang,
  {_fill_expr('text')} AS text, coalesce(CAST("retweetCount" AS VARCHAR), '0') AS "retweetCount",
  coalesce(CAST("user".id AS VARCHAR), '0') AS user_id, {_fill_expr('"user".name')} AS user_name,
  {_fill_expr('"user"."createdAt"')} AS "user_createdAt",
  {_entity_expr('"hashtagEntities"', 'text')} AS hashtags, {_entity_expr('"urlEntities"', 'url')} AS urls,
  {_entity_expr('"mediaEntities"', '"mediaURL"')} AS media,
  {_entity_expr('"userMentionEntities"', 'name')} AS "userMention",
  {_fill_expr(_BOX_TYPE)} AS "boundingBoxType", {_BOX_EXPR} AS "boundingBoxCoordinates"
FROM {source}
"""


EXTRACT_PLACES_SQL = places_sql("tweets")
FLATTEN_POSTS_SQL = flatten_sql("tweets")

CONCAT_HASHTAGS_SQL = _entity_sql("hashtagEntities", "text", "hashtags")
CONCAT_URLS_SQL = _entity_sql("urlEntities", "url", "urls")
CONCAT_MEDIA_SQL = _entity_sql("mediaEntities", '"mediaURL"', "media")
CONCAT_MENTIONS_SQL = _entity_sql("userMentionEntities", "name", "userMention")

FILL_MISSING_SQL = """
SELECT id,
  CASE WHEN "createdAt" IS NULL OR "createdAt" = '' THEN 'NAN' ELSE "createdAt" END AS "createdAt",
  CASE WHEN source IS NULL OR source = '' THEN 'NAN' ELSE source END AS source,
  CASE WHEN lang IS NULL OR lang = '' THEN 'NAN' ELSE lang END AS lang,
  CASE WHEN text IS NULL OR text = '' THEN 'NAN' ELSE text END AS text,
  CASE WHEN "user".name IS NULL OR "user".name = '' THEN 'NAN' ELSE "user".name END AS user_name,
  CASE WHEN "user"."createdAt" IS NULL OR "user"."createdAt" = '' THEN 'NAN' ELSE "user"."createdAt" END AS "user_createdAt",
  CASE WHEN place."boundingBoxType" IS NULL OR place."boundingBoxType" = '' THEN 'NAN'
       ELSE place."boundingBoxType" END AS "boundingBoxType"
FROM tweets
"""

LATE_DELIVERIES_SQL = """
WITH t AS (
  SELECT id, received_at,
         coalesce(try_strptime("createdAt", '%b %-d, %Y %-I:%M:%S %p'),
                  try_strptime("createdAt", '%Y-%m-%dT%H:%M:%SZ')) AS created_at
  FROM tweets)
SELECT id, created_at, received_at,
       floor((epoch_us(received_at) - epoch_us(created_at)) / 1000000)::BIGINT AS lag_seconds
FROM t WHERE created_at IS NOT NULL AND epoch_us(received_at) - epoch_us(created_at) > 3600000000
"""

FILTER_HAS_TEXT_SQL = "SELECT id, text FROM tweets WHERE text >= ' '"

DEDUPE_POSTS_SQL = """
SELECT id, count(*) AS deliveries, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at, max("retweetCount") AS max_retweet_count
FROM tweets GROUP BY id
"""


def flatten_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post as its id and the archive's 14 text cells."""
    return common.tweets(spark, tables_dir).select("id", *P.archive_cells())


def fill_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven scalar text cells, ``NAN`` where missing or empty."""
    names = ["createdAt", "source", "lang", "text", "user_name", "user_createdAt", "boundingBoxType"]
    return common.tweets(spark, tables_dir).select("id", *P.archive_cells()).select("id", *names)


def _entity_cell(spark, tables_dir, column: str, field: str, name: str) -> DataFrame:
    return common.tweets(spark, tables_dir).select("id", P.join_entities(F.col(column), field).alias(name))


def concat_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _entity_cell(spark, tables_dir, "hashtagEntities", "text", "hashtags")


def concat_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _entity_cell(spark, tables_dir, "urlEntities", "url", "urls")


def concat_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _entity_cell(spark, tables_dir, "mediaEntities", "mediaURL", "media")


def concat_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _entity_cell(spark, tables_dir, "userMentionEntities", "name", "userMention")


def format_bounding_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    return common.tweets(spark, tables_dir).select(
        "id", P.format_bounding_box(F.col("place.boundingBoxCoordinates")).alias("box"))


def extract_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's place row: id, box type and rendered box (posts without a place too)."""
    return common.tweets(spark, tables_dir).select("id", *P.place_cells())


def serialize_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post as one JSON object with the record's fields (arrival time excluded)."""
    return common.tweets(spark, tables_dir).select("id", F.to_json(F.struct(*POST_FIELDS)).alias("value"))


def filter_has_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return common.tweets(spark, tables_dir).select("id", "text").where(has_text(F.col("text")))


def dedupe_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per post id: deliveries, first and last arrival, highest repost count.

    A partial aggregation per id, so a post delivered many times is combined map-side.
    """
    return (common.tweets(spark, tables_dir).groupBy("id")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at"),
                 F.max("retweetCount").alias("max_retweet_count")))


def late_deliveries(spark: SparkSession, tables_dir: str, threshold_seconds: int = 3600) -> DataFrame:
    """Deliveries that arrived more than ``threshold_seconds`` after the post's creation."""
    df = common.tweets(spark, tables_dir).select(
        "id", parse_created_at(F.col("createdAt")).alias("created_at"), "received_at")
    late = df.where(F.col("created_at").isNotNull() &
                    ((F.unix_micros("received_at") - F.unix_micros("created_at")) > F.lit(threshold_seconds * 1_000_000)))
    return late.select("id", "created_at", "received_at",
                       whole_seconds_between(F.col("created_at"), F.col("received_at")).alias("lag_seconds"))
