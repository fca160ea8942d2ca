"""Model queries: training, prediction, language filtering and model comparison.

Examples for training and evaluation come from the current archive: every resolved post
with a text cell (the string ``NAN`` of an empty post is text like any other), labelled
by its emoticon score and described by the hashed counts of its cleaned words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from humeur.functions import text as T
from humeur.functions.lexicon import Lexicon
from humeur.functions.posts import box_centre
from humeur.functions.times import parse_created_at, utc_day, week_start
from humeur.operators import evaluation as E
from humeur.operators.archive import archive_texts, resolve_archive
from humeur.operators.classify import keep_french, with_sentiment
from humeur.operators.features import hash_vector
from humeur.operators.naive_bayes import fit, latest_model
from humeur.operators.scoring import with_scores
from humeur.operators.subjects import tag_subjects
from humeur.operators.tuning import cross_validate, with_candidate_features
from humeur.plans import common
from humeur.plans.archive import RESOLVE_ARCHIVE_SQL, SCAN_ARCHIVE_TEXT_SQL
from humeur.plans.subjects import CREATED_SQL, SUBJECT_MATCH_SQL, subject_tokens_sql
from humeur.plans.text import bucket_counts_sql, example_rows_sql
from humeur.session import job_folder, stored
from humeur.sources.registry import read_registry, save_model
from humeur.sources.tables import read_table

SENTIMENT, LANGUAGE = "sentiment", "language"
SENTIMENT_BUCKETS, LANGUAGE_BUCKETS = 250, 100


# Reference SQL (DuckDB dialect). A model predicts labels[c] for the class c maximising
# pi[c] plus the count-weighted sum of theta[c] over the row's buckets (lowest c on ties).
def _model_sql(task: str) -> str:
    return (f"(SELECT * FROM model_store WHERE task = '{task}' "
            "ORDER BY saved_at DESC, model_path DESC LIMIT 1)")


def prediction_sql(features: str, model: str) -> str:
    scores = (f"list_transform(range(1, len({model}.labels) + 1), lambda c: coalesce(list_sum(list_transform("
              f"{features}, lambda x: x.n * {model}.theta[c][x.b + 1])), 0.0) + {model}.pi[c])")
    return f"list_transform([{scores}], lambda s: {model}.labels[list_position(s, list_max(s))])[1]"


PREDICT_SENTIMENT_SQL = f"""
WITH m AS {_model_sql('sentiment')},
c AS (SELECT x.*, m.num_features AS nf FROM {example_rows_sql('tweets')} x, m WHERE text >= ' '),
f AS {bucket_counts_sql('c')}
SELECT c.id, {prediction_sql('f.fs', 'm')} AS sentiment FROM c JOIN f ON c.r = f.r, m
"""
FILTER_LANGUAGE_SQL = f"""
WITH m AS {_model_sql('language')},
c AS (SELECT row_number() OVER () AS r, id, text, (SELECT num_features FROM m) AS nf,
             list_filter(string_split_regex(text, '[ \\t\\n\\x0B\\f\\r]'), lambda x: x <> '') AS tokens
      FROM tweets WHERE text IS NOT NULL),
f AS {bucket_counts_sql('c')}
SELECT c.id, c.text FROM c JOIN f ON c.r = f.r, m WHERE {prediction_sql('f.fs', 'm')} = 1.0
"""


SCORE_ALL_MODELS_SQL = f"""
WITH x AS {example_rows_sql(f'({SCAN_ARCHIVE_TEXT_SQL})')},
e AS (SELECT row_number() OVER () AS r, x.id, x.label, x.tokens, m.model_path, m.num_features AS nf,
             m.labels, m.pi, m.theta
      FROM x, (SELECT * FROM model_store WHERE task = 'sentiment') m),
f AS {bucket_counts_sql('e')}
SELECT e.model_path, e.id, e.label, {prediction_sql('f.fs', 'e')} AS prediction FROM e JOIN f ON e.r = f.r
"""
MODEL_ACCURACY_SQL = f"""
WITH s AS ({SCORE_ALL_MODELS_SQL})
SELECT m.model_path, count(s.id) AS examples, count(s.id) FILTER (WHERE s.prediction = s.label) AS correct,
       CASE WHEN count(s.id) = 0 THEN 0.0
            ELSE count(s.id) FILTER (WHERE s.prediction = s.label) / count(s.id) END AS f1
FROM (SELECT model_path FROM model_store WHERE task = 'sentiment') m LEFT JOIN s ON s.model_path = m.model_path
GROUP BY m.model_path
"""
CONFUSION_MATRIX_SQL = f"""
SELECT model_path, label, prediction, count(*) AS examples FROM ({SCORE_ALL_MODELS_SQL}) GROUP BY ALL
"""
CLASS_METRICS_SQL = f"""
WITH s AS ({SCORE_ALL_MODELS_SQL}),
classes AS (SELECT model_path, label AS c FROM s UNION SELECT model_path, prediction FROM s),
counts AS (SELECT k.model_path, k.c,
                  count(*) FILTER (WHERE s.label = k.c AND s.prediction = k.c) AS hits,
                  count(*) FILTER (WHERE s.prediction = k.c) AS predicted,
                  count(*) FILTER (WHERE s.label = k.c) AS labelled
           FROM classes k JOIN s ON s.model_path = k.model_path GROUP BY ALL),
ratios AS (SELECT model_path, c, CASE WHEN predicted = 0 THEN 0.0 ELSE hits / predicted END AS p,
                  CASE WHEN labelled = 0 THEN 0.0 ELSE hits / labelled END AS rc FROM counts)
SELECT model_path, c AS label, p AS precision, rc AS recall,
       CASE WHEN p + rc = 0 THEN 0.0 ELSE 2.0 * p * rc / (p + rc) END AS f1
FROM ratios
"""
MODEL_LEADERBOARD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY f1 DESC, model_path DESC) AS INT) AS rank, model_path, f1
FROM ({MODEL_ACCURACY_SQL})
"""
SELECT_BEST_MODEL_SQL = f"""
SELECT model_path AS best_model, f1 AS f1_score FROM ({MODEL_ACCURACY_SQL})
ORDER BY f1 DESC, model_path DESC LIMIT 1
"""
MODEL_AGREEMENT_SQL = f"""
WITH s AS ({SCORE_ALL_MODELS_SQL})
SELECT a.model_path AS model_a, b.model_path AS model_b, count(*) AS examples,
       count(*) FILTER (WHERE a.prediction = b.prediction) / count(*) AS agreement
FROM s a JOIN s b ON a.id = b.id AND a.model_path < b.model_path
GROUP BY ALL
"""


def french_scored_sql(source: str) -> str:
    """Reference SQL: id, text and sentiment of the rows of ``source`` (id, text) whose text
    is scoreable and classed as French by the latest language model."""
    return f"""(
WITH lm AS {_model_sql('language')}, sm AS {_model_sql('sentiment')},
lr AS (SELECT row_number() OVER () AS r, id, text, (SELECT num_features FROM lm) AS nf,
              list_filter(string_split_regex(text, '[ \\t\\n\\x0B\\f\\r]'), lambda x: x <> '') AS tokens
       FROM {source} WHERE text >= ' '),
lf AS {bucket_counts_sql('lr')},
fr AS (SELECT lr.id, lr.text FROM lr JOIN lf ON lr.r = lf.r, lm WHERE {prediction_sql('lf.fs', 'lm')} = 1.0),
c AS (SELECT x.*, sm.num_features AS nf FROM {example_rows_sql('fr')} x, sm),
f AS {bucket_counts_sql('c')}
SELECT c.id, c.text, {prediction_sql('f.fs', 'sm')} AS sentiment FROM c JOIN f ON c.r = f.r, sm)"""


SCORE_ARCHIVE_SQL = f"SELECT id, sentiment FROM {french_scored_sql(f'({SCAN_ARCHIVE_TEXT_SQL})')}"
OPINION_SHARE_DAILY_SQL = f"""
WITH scored AS {french_scored_sql(f'({SCAN_ARCHIVE_TEXT_SQL})')},
dated AS (SELECT scored.id, scored.sentiment, CAST(created AS DATE) AS day, {subject_tokens_sql('scored.text')} AS tokens
          FROM scored JOIN (SELECT id, {CREATED_SQL} AS created FROM ({RESOLVE_ARCHIVE_SQL})) a ON a.id = scored.id
          WHERE created IS NOT NULL),
matched AS (SELECT s.subject_id, dated.day, dated.sentiment FROM dated, tracked_subjects s WHERE {SUBJECT_MATCH_SQL})
SELECT subject_id, day, sentiment, count(*) AS posts,
       count(*) / sum(count(*)) OVER (PARTITION BY subject_id, day) AS share
FROM matched GROUP BY subject_id, day, sentiment
"""
NET_OPINION_DAILY_SQL = f"""
SELECT subject_id, day, sum(posts) AS posts,
       sum(CASE WHEN sentiment = 2.0 THEN posts ELSE 0 END) AS positive,
       sum(CASE WHEN sentiment = 0.0 THEN posts ELSE 0 END) AS negative,
       (sum(CASE WHEN sentiment = 2.0 THEN posts ELSE 0 END) - sum(CASE WHEN sentiment = 0.0 THEN posts ELSE 0 END))
         / sum(posts) AS net
FROM ({OPINION_SHARE_DAILY_SQL}) GROUP BY subject_id, day
"""


NET_OPINION_WEEKLY_SQL = f"""
WITH w AS (SELECT subject_id, CAST(date_trunc('week', day) AS DATE) AS week_start, CAST(sum(posts) AS BIGINT) AS posts,
                  CAST(coalesce(sum(posts) FILTER (WHERE sentiment = 2.0), 0) AS BIGINT) AS positive,
                  CAST(coalesce(sum(posts) FILTER (WHERE sentiment = 0.0), 0) AS BIGINT) AS negative
           FROM ({OPINION_SHARE_DAILY_SQL}) GROUP BY 1, 2)
SELECT w.*, (w.positive - w.negative) / w.posts AS net_opinion,
       (w.positive - w.negative) / w.posts - (p.positive - p.negative) / p.posts AS change
FROM w LEFT JOIN w p ON p.subject_id = w.subject_id AND p.week_start = w.week_start - 7
"""
MODEL_DRIFT_SQL = f"""
SELECT s.model_path, CAST(date_trunc('week', a.created) AS DATE) AS week_start, count(*) AS examples,
       count(*) FILTER (WHERE s.prediction = s.label) AS correct,
       count(*) FILTER (WHERE s.prediction = s.label) / count(*) AS accuracy
FROM ({SCORE_ALL_MODELS_SQL}) s JOIN (SELECT id, {CREATED_SQL} AS created FROM ({RESOLVE_ARCHIVE_SQL})) a ON a.id = s.id
WHERE a.created IS NOT NULL GROUP BY 1, 2
"""


_NUMBER_SQL = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"
_POINT_SQL = rf"^Latitude_(\d+) :({_NUMBER_SQL}),Longitude_(\d+) :({_NUMBER_SQL})$"
OPINION_MAP_SQL = f"""
WITH scored AS {french_scored_sql(f'({SCAN_ARCHIVE_TEXT_SQL})')},
points AS (SELECT id, regexp_extract(piece, '{_POINT_SQL}', ['i', 'lat', 'j', 'lon']) AS p
           FROM (SELECT id, unnest(string_split(boundingBoxCoordinates, ';')) AS piece FROM ({RESOLVE_ARCHIVE_SQL}))),
numbers AS (SELECT id, CAST(p.lat AS DOUBLE) AS lat, CAST(p.lon AS DOUBLE) AS lon FROM points WHERE p.i <> '' AND p.i = p.j),
centres AS (SELECT id, CAST(floor((min(lat) + max(lat)) / 2) AS INT) AS lat, CAST(floor((min(lon) + max(lon)) / 2) AS INT) AS lon
            FROM numbers GROUP BY id),
placed AS (SELECT c.lat, c.lon, s.sentiment, {subject_tokens_sql('s.text')} AS tokens FROM scored s JOIN centres c ON c.id = s.id)
SELECT s.subject_id, p.lat, p.lon, count(*) AS posts, count(*) FILTER (WHERE p.sentiment = 2.0) AS positive,
       count(*) FILTER (WHERE p.sentiment = 0.0) AS negative,
       (count(*) FILTER (WHERE p.sentiment = 2.0) - count(*) FILTER (WHERE p.sentiment = 0.0)) / count(*) AS net_opinion
FROM placed p, tracked_subjects s WHERE {SUBJECT_MATCH_SQL} GROUP BY ALL
"""


def sentiment_examples(texts: DataFrame, lexicon: Lexicon, *others: str) -> DataFrame:
    """(id, label, tokens and ``others``): weak label and cleaned words of each (id, text) row."""
    df = with_scores(texts, lexicon)
    return df.select("id", "label", T.tokenize_clean(F.col("clean")).alias("tokens"), *others)


def archive_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    texts = archive_texts(read_table(spark, tables_dir, "tweet_archive"))
    return sentiment_examples(texts, common.lexicon(spark, tables_dir))


def model_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_store")


def predict_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment of every post with scoreable text, by the latest sentiment model."""
    model = latest_model(model_store(spark, tables_dir), SENTIMENT)
    posts = common.posts(spark, tables_dir, "id", "text").where(T.has_text(F.col("text")))
    return with_sentiment(posts, common.lexicon(spark, tables_dir), model).select("id", "sentiment")


def filter_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts the latest language model classes as French."""
    model = latest_model(model_store(spark, tables_dir), LANGUAGE)
    posts = common.posts(spark, tables_dir, "id", "text", text_required=True)
    return keep_french(posts, model).select("id", "text")


def scored_archive(spark: SparkSession, tables_dir: str, *others: str) -> DataFrame:
    """(id, text, createdAt, sentiment and ``others`` of the cells) of current archive posts
    kept as French."""
    store = model_store(spark, tables_dir)
    language, sentiment = latest_model(store, LANGUAGE), latest_model(store, SENTIMENT)
    current = resolve_archive(read_table(spark, tables_dir, "tweet_archive")).select("id", "text", "createdAt", *others)
    french = keep_french(current.where(T.has_text(F.col("text"))), language)
    scored = with_sentiment(french, common.lexicon(spark, tables_dir), sentiment)
    return scored.select("id", "text", "createdAt", "sentiment", *others)


def score_archive(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Backfill sentiment for the current archive's French posts; written to a table
    keyed by id (under ``output_dir``, or a new folder under the checkpoint root) and
    returned as read back."""
    out = output_dir or job_folder(spark, "scored_archive")
    scored_archive(spark, tables_dir).select("id", "sentiment").write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def _sentiment_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_store(spark, tables_dir).where(F.col("task") == SENTIMENT)


def _predicted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.with_predictions(archive_examples(spark, tables_dir), _sentiment_models(spark, tables_dir))


def score_all_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archive example predicted by every saved sentiment model."""
    return E.long_predictions(_predicted(spark, tables_dir))


def model_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.accuracy(_predicted(spark, tables_dir), _sentiment_models(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.confusion(score_all_models(spark, tables_dir))


def class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.class_metrics(confusion_matrix(spark, tables_dir))


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.leaderboard(model_accuracy(spark, tables_dir))


def model_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.agreement(_predicted(spark, tables_dir), _sentiment_models(spark, tables_dir))


def select_best_model(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Evaluate every saved sentiment model and record the best one (a one-row table)."""
    if _sentiment_models(spark, tables_dir).isEmpty():
        raise LookupError("no sentiment model in the registry: nothing to select")
    out = output_dir or job_folder(spark, "best_model")
    E.best(model_accuracy(spark, tables_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def _parameters_table(spark: SparkSession, registry_dir: str, model_path: str) -> DataFrame:
    """(label, bucket, log_prior, log_prob) of one registered model, read back by Spark."""
    row = read_registry(spark, registry_dir).where(F.col("model_path") == model_path)
    per_class = row.select(F.posexplode(F.arrays_zip("labels", "pi", "theta")).alias("c", "z"))
    return per_class.select(F.col("z.labels").alias("label"), F.col("z.pi").alias("log_prior"),
                            F.posexplode("z.theta").alias("bucket", "log_prob")).select(
        "label", F.col("bucket").cast("int"), "log_prior", "log_prob")


def train_sentiment_model(spark: SparkSession, tables_dir: str, registry_dir: str | None = None,
                          num_features: int = SENTIMENT_BUCKETS, smoothing: float = 1.0) -> DataFrame:
    """Fit the sentiment model on every archive example, save it as a new version, and
    return its parameters as read back from the registry."""
    registry = registry_dir or job_folder(spark, "registry")
    examples = hash_vector(archive_examples(spark, tables_dir), "tokens", num_features, "features")
    model, params = fit(examples, "features", "label", num_features, smoothing, task=SENTIMENT)
    saved = save_model(spark, model, params, registry)
    return _parameters_table(spark, registry, saved.model_path)


def tune_sentiment_model(spark: SparkSession, tables_dir: str, registry_dir: str | None = None,
                         buckets: Sequence[int] = (100, 250, 1000), smoothings: Sequence[float] = (0.5, 1.0)) -> DataFrame:
    """How well each pair of bucket count and smoothing labels examples it was not trained on.

    The best pair is then trained on all examples and saved as a new model version (unless
    there are no examples). Bucket counts must differ from each other.
    """
    examples = stored(with_candidate_features(archive_examples(spark, tables_dir), buckets), "examples")
    results = cross_validate(spark, examples, buckets, smoothings)
    best = results.where("best").first()
    if best["examples"]:
        vectors = hash_vector(examples, "tokens", best["num_features"], "features")
        model, params = fit(vectors, "features", "label", best["num_features"], best["smoothing"], task=SENTIMENT)
        save_model(spark, model, params, registry_dir or job_folder(spark, "registry"))
    return results


def language_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post row with text and declared language: label 1.0 for ``fr``, raw tokens."""
    posts = common.posts(spark, tables_dir, "text", "lang")
    posts = posts.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    return posts.select(F.when(F.col("lang") == "fr", 1.0).otherwise(0.0).alias("label"),
                        T.tokenize_raw(F.col("text")).alias("tokens"))


def train_language_model(spark: SparkSession, tables_dir: str, registry_dir: str | None = None,
                         num_features: int = LANGUAGE_BUCKETS, smoothing: float = 1.0) -> DataFrame:
    """Fit the French-or-not model on declared languages and register it as ``language``."""
    registry = registry_dir or job_folder(spark, "registry")
    examples = hash_vector(language_examples(spark, tables_dir), "tokens", num_features, "features")
    model, params = fit(examples, "features", "label", num_features, smoothing, task=LANGUAGE)
    saved = save_model(spark, model, params, registry)
    return _parameters_table(spark, registry, saved.model_path)


def opinion_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject and UTC day, the share of scored French archive posts per sentiment.

    Counts are aggregated per (subject, day, sentiment) first; the share divides by the
    day's total over a window on those few aggregated rows.
    """
    scored = scored_archive(spark, tables_dir).withColumn("created_at", parse_created_at(F.col("createdAt")))
    tagged = tag_subjects(scored.where(F.col("created_at").isNotNull()), common.subjects(spark, tables_dir))
    counts = tagged.groupBy("subject_id", utc_day(F.col("created_at")).alias("day"), "sentiment").agg(
        F.count(F.lit(1)).alias("posts"))
    day = Window.partitionBy("subject_id", "day")
    return counts.withColumn("share", F.col("posts") / F.sum("posts").over(day))


def net_opinion_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject and UTC day: scored French archive posts, how many are positive (2.0)
    and negative (0.0), and the net opinion, share positive minus share negative."""
    shares = opinion_share_daily(spark, tables_dir)
    daily = shares.groupBy("subject_id", "day").agg(
        F.sum("posts").alias("posts"),
        F.sum(F.when(F.col("sentiment") == 2.0, F.col("posts")).otherwise(0)).alias("positive"),
        F.sum(F.when(F.col("sentiment") == 0.0, F.col("posts")).otherwise(0)).alias("negative"))
    return daily.withColumn("net", (F.col("positive") - F.col("negative")) / F.col("posts"))


def net_opinion_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject and ISO week: scored French archive posts, how many are positive and
    negative, the net opinion, and its change from the week before (null when the subject has
    no posts in that week), to show turning points."""
    weeks = opinion_share_daily(spark, tables_dir).groupBy("subject_id", week_start(F.col("day")).alias("week_start")).agg(
        F.sum("posts").alias("posts"),
        F.sum(F.when(F.col("sentiment") == 2.0, F.col("posts")).otherwise(0)).alias("positive"),
        F.sum(F.when(F.col("sentiment") == 0.0, F.col("posts")).otherwise(0)).alias("negative"))
    net = weeks.withColumn("net_opinion", (F.col("positive") - F.col("negative")) / F.col("posts"))
    by_week = Window.partitionBy("subject_id").orderBy("week_start")
    follows = F.lag("week_start").over(by_week) == F.date_sub("week_start", 7)
    return net.withColumn("change", F.when(follows, F.col("net_opinion") - F.lag("net_opinion").over(by_week)))


def opinion_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject and ISO week, how many authors hold each opinion and which one they held
    the week before (``none`` if they did not write on the subject then).

    An author's opinion is what more of their scored posts say, ``neutral`` if positive and
    negative ones are equally many. Posts without an author or a time are left out.
    """
    week = week_start(utc_day(parse_created_at(F.col("createdAt"))))
    scored = scored_archive(spark, tables_dir, "user_id").withColumn("week_start", week)
    known = scored.where("week_start IS NOT NULL AND user_id NOT IN ('NAN', '0')")
    balance = F.sum(F.when(F.col("sentiment") == 2.0, 1).when(F.col("sentiment") == 0.0, -1).otherwise(0))
    opinion = F.when(balance > 0, "positive").when(balance < 0, "negative").otherwise("neutral")
    held = (tag_subjects(known, common.subjects(spark, tables_dir))
            .groupBy("subject_id", "week_start", "user_id").agg(opinion.alias("to_opinion")))
    by_week = Window.partitionBy("subject_id", "user_id").orderBy("week_start")
    follows = F.lag("week_start").over(by_week) == F.date_sub("week_start", 7)
    earlier = F.when(follows, F.lag("to_opinion").over(by_week))
    moves = held.withColumn("from_opinion", F.coalesce(earlier, F.lit("none")))
    return moves.groupBy("subject_id", "week_start", "from_opinion", "to_opinion").agg(F.count(F.lit(1)).alias("authors"))


def opinion_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject and cell of one degree, how many scored French archive posts come from
    there, how many are positive and negative, and the net opinion.

    A post lies at the centre of its place's box; posts without a readable box are left out.
    """
    placed = scored_archive(spark, tables_dir, "boundingBoxCoordinates").withColumn("centre", box_centre(F.col("boundingBoxCoordinates")))
    cells = (placed.withColumns({side: F.floor(F.col(f"centre.{side}")).try_cast("int") for side in ("lat", "lon")})
             .where("lat IS NOT NULL AND lon IS NOT NULL").select("text", "sentiment", "lat", "lon"))
    return (tag_subjects(cells, common.subjects(spark, tables_dir)).groupBy("subject_id", "lat", "lon")
            .agg(F.count(F.lit(1)).alias("posts"), F.count_if(F.col("sentiment") == 2.0).alias("positive"),
                 F.count_if(F.col("sentiment") == 0.0).alias("negative"))
            .withColumn("net_opinion", (F.col("positive") - F.col("negative")) / F.col("posts")))


def model_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each saved sentiment model's accuracy against the weak labels per ISO week in which the
    posts were created, to show when a model goes stale. Posts without a time are left out."""
    texts = archive_texts(read_table(spark, tables_dir, "tweet_archive"), "createdAt")
    week = week_start(utc_day(parse_created_at(F.col("createdAt"))))
    dated = texts.select("id", "text", week.alias("week_start")).where(F.col("week_start").isNotNull())
    examples = sentiment_examples(dated, common.lexicon(spark, tables_dir), "week_start")
    return E.accuracy_by(E.with_predictions(examples, _sentiment_models(spark, tables_dir), others=["week_start"]), "week_start")
