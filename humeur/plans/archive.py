"""Queries over the post archive: the current version of each post and its texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from humeur.functions import text as T
from humeur.operators.archive import archive_texts, latest_versions, resolve_archive as resolve
from humeur.operators.scoring import with_scores
from humeur.plans import common
from humeur.plans.text import cleaned_posts_sql
from humeur.session import job_folder
from humeur.sources.growing import GrowingTable
from humeur.sources.schema import ARCHIVE_CELLS, TABLE_SCHEMAS
from humeur.sources.tables import read_table, table_path


# Reference SQL (DuckDB dialect): the latest written version of each post.
_CELLS = ('"createdAt", source, lang, text, "retweetCount", user_id, user_name, "user_createdAt", hashtags, urls, '
          'media, "userMention", "boundingBoxType", "boundingBoxCoordinates"')
_CELL_ORDER = ", ".join(f"{c.strip()} DESC NULLS LAST" for c in _CELLS.split(","))
RESOLVE_ARCHIVE_SQL = f"""
SELECT id, {_CELLS} FROM tweet_archive
QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, written_at DESC, {_CELL_ORDER}) = 1
"""
COMPACT_ARCHIVE_SQL = RESOLVE_ARCHIVE_SQL.replace("SELECT id,", "SELECT id, batch_id, written_at,", 1)
SCAN_ARCHIVE_TEXT_SQL = f"SELECT id, text FROM ({RESOLVE_ARCHIVE_SQL}) WHERE text IS NOT NULL"
PREVIEW_EXAMPLES_SQL = (f"SELECT id, label, list_filter(string_split_regex(clean, '\\s'), lambda x: x <> '') AS tokens "
                        f"FROM ({cleaned_posts_sql(f'({SCAN_ARCHIVE_TEXT_SQL} ORDER BY id LIMIT 4)')})")


def resolve_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per post id: its latest written version, cells unchanged."""
    return resolve(read_table(spark, tables_dir, "tweet_archive"))


def compact_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive as stored after compaction: one row per post id, namely its latest
    written version, with its own batch and time of writing.

    The table itself is left as it is; the compacted version goes to a folder of this run.
    """
    archive = GrowingTable(spark, table_path(tables_dir, "tweet_archive"), job_folder(spark, "compacted_archive"),
                           TABLE_SCHEMAS["tweet_archive"])
    archive.compact(latest_versions)
    return archive.read().select("id", "batch_id", "written_at", *ARCHIVE_CELLS)


def scan_archive_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training corpus: (id, text) of every current archive post with a text cell."""
    return archive_texts(read_table(spark, tables_dir, "tweet_archive"))


def preview_examples(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """The ``n`` training examples with the smallest post id: id, weak label, tokens.

    The top ``n`` are taken before any cleaning, so only they are cleaned.
    """
    lex = common.lexicon(spark, tables_dir)
    first = scan_archive_text(spark, tables_dir).orderBy("id").limit(n)
    df = with_scores(first, lex)
    return df.select("id", "label", T.tokenize_clean(F.col("clean")).alias("tokens"))
