"""Subject analytics over landed posts: who talks about each tracked subject, when, and how.

Every query matches posts to all tracked subjects (active or not) with the keyword rule of
``humeur.functions.keywords``. Matching is a narrow projection; the aggregations below are
keyed by subject plus a second key (label, hour, hashtag, post id), and use partial
aggregation, so a subject that catches most of the feed is split across tasks by its
second key before the final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from humeur.functions.keywords import text_tokens
from humeur.functions.times import parse_created_at, utc_hour
from humeur.functions.unicode import to_nfc_array
from humeur.operators.archive import archive_texts
from humeur.operators.influence import account_influence
from humeur.operators.parallelism import explode_rows
from humeur.operators.scoring import with_scores
from humeur.operators.subjects import matched_keywords, tag_subjects
from humeur.operators.suggestions import suggest_words
from humeur.plans import common
from humeur.plans.text import LABELLED_POSTS_SQL
from humeur.session import stored
from humeur.sources.tables import read_table


# Reference SQL (DuckDB dialect) for the exact subject queries. A subject matches a post
# when it has no keywords, or when every word of one keyword is among the post's tokens
# (or, for a word not starting with '#', its '#' or '@' form).
def subject_tokens_sql(text: str) -> str:
    return f"regexp_extract_all(lower(nfc_normalize({text})), '[\\p{{L}}\\p{{Nd}}\\p{{M}}_#@]+')"


_TOKENS_SQL = subject_tokens_sql("text")
_WORD_SQL = ("CASE WHEN starts_with(w, '#') THEN list_contains(tokens, w) "
             "ELSE list_has_any(tokens, [w, '#' || w, '@' || w]) END")


def _keyword_sql(keyword: str) -> str:
    words = f"list_filter(string_split(lower(nfc_normalize({keyword})), ' '), lambda w: w <> '')"
    return f"(tokens IS NOT NULL AND coalesce(list_bool_and(list_transform({words}, lambda w: {_WORD_SQL})), true))"


SUBJECT_MATCH_SQL = ("(CASE WHEN len(coalesce(s.keywords, [])) = 0 THEN true ELSE coalesce(list_bool_or(list_transform("
                f"list_filter(s.keywords, lambda k: k IS NOT NULL), lambda k: {_keyword_sql('k')})), false) END)")
_MATCHED_SQL = (f"SELECT s.subject_id, t.* FROM (SELECT *, {_TOKENS_SQL} AS tokens FROM tweets) t, "
                f"tracked_subjects s WHERE {SUBJECT_MATCH_SQL}")
CREATED_SQL = ("coalesce(try_strptime(\"createdAt\", '%b %-d, %Y %-I:%M:%S %p'), "
                "try_strptime(\"createdAt\", '%Y-%m-%dT%H:%M:%SZ'))")

FILTER_KEYWORDS_SQL = f"SELECT subject_id, id FROM ({_MATCHED_SQL})"
APPROX_TOP_HASHTAGS_SQL = """
SELECT hashtag, count(*) AS rows FROM (
  SELECT DISTINCT r, lower(nfc_normalize(h.text)) AS hashtag
  FROM (SELECT row_number() OVER () AS r, "hashtagEntities" FROM tweets), unnest("hashtagEntities") AS u(h))
WHERE hashtag IS NOT NULL AND hashtag <> ''
GROUP BY hashtag ORDER BY rows DESC, hashtag LIMIT 20
"""
SUBJECT_VOLUME_BY_HOUR_SQL = f"""
SELECT subject_id, date_trunc('hour', created) AS hour_start, count(DISTINCT id) AS posts,
       count(DISTINCT "user".id) AS users
FROM (SELECT *, {CREATED_SQL} AS created FROM ({_MATCHED_SQL})) WHERE created IS NOT NULL GROUP BY 1, 2
"""
TOP_HASHTAGS_BY_SUBJECT_SQL = f"""
WITH tags AS (SELECT subject_id, id, lower(nfc_normalize(h.text)) AS hashtag
              FROM ({_MATCHED_SQL}), unnest("hashtagEntities") AS u(h)),
counts AS (SELECT subject_id, hashtag, count(DISTINCT id) AS posts FROM tags
           WHERE hashtag IS NOT NULL AND hashtag <> '' GROUP BY 1, 2)
SELECT subject_id, CAST(rank AS INT) AS rank, hashtag, posts FROM (
  SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY posts DESC, hashtag) AS rank FROM counts)
WHERE rank <= 5
"""
SUBJECT_LABEL_COUNTS_SQL = f"""
SELECT s.subject_id, p.label, count(DISTINCT p.id) AS posts
FROM (SELECT l.*, {_TOKENS_SQL} AS tokens FROM ({LABELLED_POSTS_SQL}) l
      WHERE l.label IS NOT NULL) p, tracked_subjects s
WHERE {SUBJECT_MATCH_SQL.replace("tokens", "p.tokens")}
GROUP BY 1, 2
"""
KEYWORD_HITS_SQL = f"""
WITH kw AS (SELECT DISTINCT subject_id, k AS keyword FROM tracked_subjects, unnest(keywords) AS u(k)
            WHERE k IS NOT NULL),
t AS (SELECT id, {_TOKENS_SQL} AS tokens FROM tweets)
SELECT kw.subject_id, kw.keyword, count(DISTINCT t.id) AS posts
FROM kw LEFT JOIN t ON {_keyword_sql('kw.keyword')} GROUP BY 1, 2
"""


def filter_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(subject_id, id) for every subject and post row it matches, repeats kept."""
    posts = common.posts(spark, tables_dir, "id", "text")
    return tag_subjects(posts, common.subjects(spark, tables_dir)).select("subject_id", "id")


def subject_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posts per subject and emoticon label (rows without a label left out)."""
    lex = common.lexicon(spark, tables_dir)
    # The label is null exactly when the text is; filtering on text reaches the scan.
    texts = common.posts(spark, tables_dir, "id", "text", text_required=True)
    posts = with_scores(texts, lex).select("id", "text", "label")
    tagged = tag_subjects(posts, common.subjects(spark, tables_dir))
    return (tagged.groupBy("subject_id", "label")
            .agg(F.count_distinct("id").alias("posts")))


def subject_volume_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posts and distinct authors per subject and UTC hour of creation."""
    posts = common.posts(spark, tables_dir, "id", "text", F.col("user.id").alias("user_id"),
                         parse_created_at(F.col("createdAt")).alias("created_at"))
    posts = posts.where(F.col("created_at").isNotNull())
    tagged = tag_subjects(posts, common.subjects(spark, tables_dir))
    return (tagged.groupBy("subject_id", utc_hour(F.col("created_at")).alias("hour_start"))
            .agg(F.count_distinct("id").alias("posts"), F.count_distinct("user_id").alias("users")))


def normalised_hashtags(hashtags) -> F.Column:
    """Hashtag texts in NFC, lower-cased, null and empty ones dropped."""
    texts = to_nfc_array(F.transform(hashtags, lambda h: h["text"]))
    return F.filter(F.transform(texts, lambda h: F.lower(h)), lambda h: h.isNotNull() & (F.length(h) > 0))


def _hashtag_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    tags = df.select(*keys, explode_rows(normalised_hashtags(F.col("hashtagEntities"))).alias("hashtag"))
    return tags.where(F.col("hashtag").isNotNull())


def top_hashtags_by_subject(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` hashtags carried by most distinct posts of each subject.

    The per-(subject, hashtag) counts are already aggregated before ranking, and the
    ``row_number() <= k`` filter lets Spark cut each subject to its top ``k`` inside every
    partition before the final sort.
    """
    posts = common.posts(spark, tables_dir, "id", "text", "hashtagEntities")
    tagged = tag_subjects(posts, common.subjects(spark, tables_dir))
    counts = (_hashtag_rows(tagged, ["subject_id", "id"])
              .groupBy("subject_id", "hashtag").agg(F.count_distinct("id").alias("posts")))
    w = Window.partitionBy("subject_id").orderBy(F.desc("posts"), F.asc("hashtag"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("subject_id", F.col("rank").cast("int"), "hashtag", "posts"))


def keyword_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posts caught by each single keyword of each subject, zeros included."""
    subjects = common.subjects(spark, tables_dir)
    posts = common.posts(spark, tables_dir, "id", "text")
    tokens = posts.select("id", text_tokens(F.col("text")).alias("tokens"))
    hits = (tokens.select("id", explode_rows(matched_keywords("tokens", subjects)).alias("m"))
            .where(F.col("m").isNotNull())
            .groupBy(F.col("m.subject_id").alias("subject_id"), F.col("m.keyword").alias("keyword"))
            .agg(F.count_distinct("id").alias("posts")))
    listed = (read_table(spark, tables_dir, "tracked_subjects")
              .select("subject_id", F.explode("keywords").alias("keyword"))
              .where(F.col("keyword").isNotNull()).distinct())
    return (listed.join(hits, ["subject_id", "keyword"], "left")
            .select("subject_id", "keyword", F.coalesce(F.col("posts"), F.lit(0)).cast("bigint").alias("posts")))


def approx_distinct_users_by_subject(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per subject (relative error ``rsd``)."""
    posts = common.posts(spark, tables_dir, "id", "text", F.col("user.id").alias("user_id"))
    tagged = tag_subjects(posts, common.subjects(spark, tables_dir))
    return tagged.groupBy("subject_id").agg(F.approx_count_distinct("user_id", rsd).alias("users"))


QUANTILES = (0.5, 0.9, 0.99)


def approx_score_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the emoticon score per subject."""
    lex = common.lexicon(spark, tables_dir)
    texts = common.posts(spark, tables_dir, "id", "text", text_required=True)
    posts = with_scores(texts, lex).select("id", "text", "score")
    tagged = tag_subjects(posts, common.subjects(spark, tables_dir))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    agg = tagged.groupBy("subject_id").agg(F.percentile_approx("score", qs, accuracy).alias("scores"))
    return agg.select("subject_id", F.explode(F.arrays_zip(qs.alias("q"), F.col("scores").alias("score"))).alias("z")) \
              .select("subject_id", F.col("z.q").alias("q"), F.col("z.score").alias("score"))


def approx_top_hashtags(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` hashtags carried by most post rows (counted once per row).

    Counts are exact (a partially aggregated group-by over the hashtag vocabulary), which
    is within any error bound an estimate would be held to; only the top ``k`` reach the
    driver through Spark's bounded take-ordered.
    """
    posts = common.tweets(spark, tables_dir).select(
        F.array_distinct(normalised_hashtags(F.col("hashtagEntities"))).alias("tags"))
    tags = posts.select(explode_rows(F.col("tags")).alias("hashtag")).where(F.col("hashtag").isNotNull())
    counts = tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("rows"))
    return counts.orderBy(F.desc("rows"), F.asc("hashtag")).limit(k)


def opinion_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject, each account that writes or is mentioned in its posts: how many accounts
    mention it, and its influence (see ``humeur.operators.influence``).

    Reposts mention the account that they repeat. Repeated posts and mentions count once.
    """
    posts = common.posts(spark, tables_dir, "text", F.col("user.id").alias("source"),
                         F.col("userMentionEntities.id").alias("targets"))
    pairs = stored(tag_subjects(posts, common.subjects(spark, tables_dir))
                   .select("subject_id", "source", F.explode_outer("targets").alias("target")).distinct(), "mentions")
    accounts = (pairs.select("subject_id", F.col("source").alias("user_id"))
                .union(pairs.select("subject_id", "target")).where("user_id IS NOT NULL").distinct())
    return account_influence(accounts, pairs.where("source <> target"))


def suggest_keywords(spark: SparkSession, tables_dir: str, most: int = 20) -> DataFrame:
    """The ``most`` words per subject that are typical of its archived posts and that its
    keywords don't catch yet, with the number of its posts holding them and their score."""
    texts = archive_texts(read_table(spark, tables_dir, "tweet_archive")).select("text")
    return suggest_words(texts, common.subjects(spark, tables_dir), most)
