"""Per-post text queries: each cleaning step on its own, the full cleaning, tokens,
emoticon matches, scores, weak labels and hashed features.

All of them are narrow projections over ``tweets`` (one output row per post row, repeats
kept, null text giving null results) except ``top_tokens_by_label`` and
``emoticon_usage``, which aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from humeur.functions import text as T
from humeur.functions.lexicon import SMILEYS, find_terms, hit_words, remove_found
from humeur.operators import cleaning
from humeur.operators.features import with_hashed_counts
from humeur.operators.scoring import emoticon_usage as usage, lexicon_matches as matches, with_scores
from humeur.operators.parallelism import explode_rows
from humeur.plans import common
from humeur.sources.tables import read_table


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return common.posts(spark, tables_dir, "id", "text")


def _map_text(spark, tables_dir, fn) -> DataFrame:
    return _texts(spark, tables_dir).select("id", fn(F.col("text")).alias("text_out"))


# Reference SQL (DuckDB dialect) for the steps plain SQL states exactly.
def _lexicon_words_sql(kind: str) -> str:
    return f"(SELECT coalesce(list(word ORDER BY ord), []) FROM lexicon WHERE kind = '{kind}' AND word <> '')"


def _removed_sql(expr: str, kind: str) -> str:
    """``expr`` with every term of ``kind`` replaced by a space, term after term."""
    return f"list_reduce(list_prepend({expr}, {_lexicon_words_sql(kind)}), lambda acc, w: replace(acc, w, ' '))"


def _found_sql(expr: str, kind: str) -> str:
    return f"CASE WHEN {expr} IS NOT NULL THEN list_filter({_lexicon_words_sql(kind)}, lambda w: contains({expr}, w)) END"


_FOLD_SQL = "regexp_replace(strip_accents(text), '[^\\x00-\\x7F]', '', 'g')"
FOLD_ACCENTS_SQL = f"SELECT id, {_FOLD_SQL} AS text_out FROM tweets"
FOLD_AND_STRIP_SQL = f"SELECT id, regexp_replace({_FOLD_SQL}, '[^A-Za-z #]', ' ', 'g') AS text_out FROM tweets"
REMOVE_LITERALS_SQL = f"SELECT id, {_removed_sql('text', 'smileys')} AS text_out FROM tweets"
EXTRACT_EMOJIS_SQL = (f"SELECT id, {_found_sql('text', 'emojis')} AS emojis, "
                      f"{_removed_sql('text', 'emojis')} AS text_out FROM tweets")
EXTRACT_SMILEYS_SQL = (f"SELECT id, {_found_sql('t1', 'smileys')} AS smileys, {_removed_sql('t1', 'smileys')} AS text_out "
                       f"FROM (SELECT id, {_removed_sql('text', 'emojis')} AS t1 FROM tweets)")
_AFTER_EMOJIS_SQL = f"SELECT id, text, {_removed_sql('text', 'emojis')} AS t1 FROM tweets WHERE text IS NOT NULL"
_FOUND_IN_POST_SQL = ("l.word <> '' AND ((l.kind = 'emojis' AND contains(t.text, l.word)) "
                      "OR (l.kind = 'smileys' AND contains(t.t1, l.word)))")
EMOTICON_USAGE_SQL = f"""
WITH t AS ({_AFTER_EMOJIS_SQL})
SELECT l.kind, l.ord, l.word, count(t.text) AS posts
FROM lexicon l LEFT JOIN t ON {_FOUND_IN_POST_SQL}
WHERE l.kind IN ('emojis', 'smileys') GROUP BY l.kind, l.ord, l.word
"""
LEXICON_MATCHES_SQL = f"""
WITH t AS ({_AFTER_EMOJIS_SQL})
SELECT t.id, l.kind, l.ord, l.word,
       CAST(coalesce(l.pos, CAST(0 AS FLOAT)) + coalesce(l.neg, CAST(0 AS FLOAT)) AS FLOAT) AS weight
FROM t JOIN lexicon l ON {_FOUND_IN_POST_SQL}
"""
def _weights_sql(kind: str, op: str) -> str:
    weight = f"CAST(coalesce(pos, CAST(0 AS FLOAT)) {op} coalesce(neg, CAST(0 AS FLOAT)) AS FLOAT)"
    return (f"(SELECT list(struct_pack(w := word, wt := CAST({weight} AS DOUBLE)) ORDER BY ord) "
            f"FROM lexicon WHERE kind = '{kind}' AND word <> '')")


def _score_sql(op: str) -> str:
    """Sum of the matched emoji rows (in the text) and smiley rows (in ``t1``, the text
    without emojis), each weighing pos op neg in 32-bit, summed in 64-bit in list order."""
    return ("CASE WHEN text IS NULL THEN NULL ELSE coalesce(list_sum(list_concat("
            f"list_transform(list_filter({_weights_sql('emojis', op)}, lambda x: contains(text, x.w)), lambda x: x.wt), "
            f"list_transform(list_filter({_weights_sql('smileys', op)}, lambda x: contains(t1, x.w)), lambda x: x.wt))), "
            "0.0) END")


def scored_posts_sql(source: str) -> str:
    """Reference SQL: id, text, score and signed score of the posts of ``source``."""
    return (f"SELECT id, text, {_score_sql('+')} AS score, {_score_sql('-')} AS signed_score "
            f"FROM (SELECT id, text, {_removed_sql('text', 'emojis')} AS t1 FROM {source})")


def labelled_posts_sql(source: str) -> str:
    return (f"SELECT id, text, score, CASE WHEN score IS NULL THEN NULL WHEN score < 0.25 THEN 0.0 "
            f"WHEN score > 0.3 THEN 2.0 ELSE 1.0 END AS label FROM ({scored_posts_sql(source)})")


# Whole-word removal: RE2 has no look-around, so the boundary characters are captured and
# put back; a second pass catches occurrences whose boundary the previous match consumed.
_W, _NW = "[A-Za-z0-9_]", "[^A-Za-z0-9_]"
_WORD_PATTERN_SQL = (f"(CASE WHEN regexp_matches(left(w, 1), '{_W}') THEN '(^|{_NW})' ELSE '({_W})' END || "
                     f"regexp_escape(w) || CASE WHEN regexp_matches(right(w, 1), '{_W}') THEN '({_NW}|$)' "
                     f"ELSE '({_W})' END)")


def _removed_words_sql(expr: str, kind: str) -> str:
    once = f"regexp_replace(acc, {_WORD_PATTERN_SQL}, '\\1 \\2', 'g')"
    twice = f"regexp_replace({once}, {_WORD_PATTERN_SQL}, '\\1 \\2', 'g')"
    return f"list_reduce(list_prepend({expr}, {_lexicon_words_sql(kind)}), lambda acc, w: {twice})"


def _masked_ascii_sql(expr: str) -> str:
    masked = (f"regexp_replace(regexp_replace(lower({expr}), 'https://t[^\\n\\r]co/[A-Za-z0-9_]*', 'url', 'g'), "
              "'@[A-Za-z0-9_]*', 'username', 'g')")
    return f"regexp_replace(strip_accents({masked}), '[^\\x00-\\x7F]', '', 'g')"


def cleaned_posts_sql(source: str) -> str:
    """Reference SQL: id, text, clean, emojis, smileys, score and label of the posts of
    ``source``."""
    words = _removed_words_sql(_removed_words_sql(_masked_ascii_sql("t2"), "stopwords_fr"), "prefixs")
    label = "CASE WHEN score IS NULL THEN NULL WHEN score < 0.25 THEN 0.0 WHEN score > 0.3 THEN 2.0 ELSE 1.0 END"
    return (f"SELECT id, text, regexp_replace({words}, '[^A-Za-z #]', ' ', 'g') AS clean, emojis, smileys, score, "
            f"{label} AS label FROM ("
            f"SELECT *, {_removed_sql('t1', 'smileys')} AS t2, {_found_sql('t1', 'smileys')} AS smileys, "
            f"{_score_sql('+')} AS score FROM ("
            f"SELECT id, text, {_removed_sql('text', 'emojis')} AS t1, {_found_sql('text', 'emojis')} AS emojis "
            f"FROM {source}))")


def _tokens_sql(clean: str) -> str:
    return f"list_filter(string_split_regex({clean}, '\\s'), lambda x: x <> '')"


# Hash buckets in SQL: signed 32-bit MurmurHash3 (x86, seed 42) of the UTF-8 bytes, taken
# modulo the bucket count as a non-negative remainder. Intermediate values are bound with
# one-element list lambdas so that no sub-expression is repeated in the text.
_M32 = 4294967296


def _mul32(a: str, c: int) -> str:
    return f"(({a})::HUGEINT * {c} % {_M32})::BIGINT"


def _rotl32(x: str, r: int) -> str:
    return f"(((({x}) << {r}) | (({x}) >> {32 - r})) & 4294967295)"


def _let(value: str, name: str, body: str) -> str:
    return f"list_transform([{value}], lambda {name}: {body})[1]"


def murmur3_bucket_sql(token: str, buckets: str, seed: int = 42) -> str:
    """SQL expression: the hash bucket of ``token`` among ``buckets`` (a number or column)."""
    hexed = f"hex(encode({token}))"
    size = f"(length({hexed}) // 2)"

    def byte(i: str) -> str:
        return f"('0x' || substr({hexed}, 2 * ({i}) + 1, 2))::BIGINT"

    block = (f"({byte('4 * b')} | ({byte('4 * b + 1')} << 8) | ({byte('4 * b + 2')} << 16) | "
             f"({byte('4 * b + 3')} << 24))")
    step = _let(_mul32(_rotl32(_mul32("k", 3432918353), 15), 461845907), "k1",
                _let("xor(h, k1)", "h1", _let(_rotl32("h1", 13), "h2", "((h2 * 5 + 3864292196) & 4294967295)")))
    body = (f"list_reduce(list_prepend({seed}::BIGINT, list_transform(range(0, {size} // 4), lambda b: {block})), "
            f"lambda h, k: {step})")
    rest, start = f"({size} % 4)", f"({size} // 4 * 4)"
    tail_k = (f"((CASE WHEN {rest} >= 3 THEN {byte(start + ' + 2')} << 16 ELSE 0 END) | "
              f"(CASE WHEN {rest} >= 2 THEN {byte(start + ' + 1')} << 8 ELSE 0 END) | "
              f"(CASE WHEN {rest} >= 1 THEN {byte(start)} ELSE 0 END))")
    tail = (f"CASE WHEN {rest} >= 1 THEN xor(hb, {_mul32(_rotl32(_mul32(tail_k, 3432918353), 15), 461845907)}) "
            "ELSE hb END")
    final = _let(f"xor(hc, {size})", "f0", _let("xor(f0, f0 >> 16)", "f1", _let(_mul32("f1", 2246822507), "f2",
            _let("xor(f2, f2 >> 13)", "f3", _let(_mul32("f3", 3266489909), "f4", _let("xor(f4, f4 >> 16)", "f5",
            f"((CASE WHEN f5 >= 2147483648 THEN f5 - {_M32} ELSE f5 END % {buckets} + {buckets}) % {buckets})"))))))
    return _let(body, "hb", _let(tail, "hc", final))


def bucket_counts_sql(rows: str) -> str:
    """For a relation with a row key ``r``, a bucket count ``nf`` and ``tokens``: per row,
    ``fs``, the (b, n) bucket counts in ascending bucket order (empty without tokens)."""
    return f"""(SELECT r, coalesce(list(struct_pack(b := b, n := n) ORDER BY b) FILTER (WHERE b IS NOT NULL), []) AS fs
  FROM (SELECT x.r, f.b, f.n FROM {rows} x LEFT JOIN (
          SELECT r, {murmur3_bucket_sql('tok', 'nf')} AS b, count(*)::DOUBLE AS n
          FROM (SELECT r, nf, unnest(tokens) AS tok FROM {rows}) GROUP BY ALL) f ON x.r = f.r)
  GROUP BY r)"""


def example_rows_sql(source: str) -> str:
    """Row-keyed cleaned posts of ``source`` with text: r, id, text, label, tokens."""
    return (f"(SELECT row_number() OVER () AS r, id, text, label, {_tokens_sql('clean')} AS tokens "
            f"FROM ({cleaned_posts_sql(source)}) WHERE text IS NOT NULL)")


SCORED_POSTS_SQL = scored_posts_sql("tweets")
LEXICON_SCORE_SQL = f"SELECT id, score FROM ({SCORED_POSTS_SQL})"
SIGNED_LEXICON_SCORE_SQL = f"SELECT id, signed_score FROM ({SCORED_POSTS_SQL})"
LABELLED_POSTS_SQL = labelled_posts_sql("tweets")
_STOP_INPUT_SQL = f"(SELECT id, {_masked_ascii_sql('text')} AS t FROM tweets)"
REMOVE_STOPWORDS_SQL = f"SELECT id, {_removed_words_sql('t', 'stopwords_fr')} AS text_out FROM {_STOP_INPUT_SQL}"
REMOVE_ELISIONS_SQL = f"SELECT id, {_removed_words_sql('t', 'prefixs')} AS text_out FROM {_STOP_INPUT_SQL}"
CLEAN_TEXT_SQL = f"SELECT id, clean, emojis, smileys FROM ({cleaned_posts_sql('tweets')})"
TOKENIZE_TEXT_SQL = f"SELECT id, {_tokens_sql('clean')} AS tokens FROM ({cleaned_posts_sql('tweets')})"
HASH_FEATURES_SQL = f"""
WITH c AS {example_rows_sql('tweets')}
SELECT id, CAST({murmur3_bucket_sql('tok', '250')} AS INT) AS bucket, count(*)::DOUBLE AS count
FROM (SELECT r, id, unnest(tokens) AS tok FROM c) GROUP BY r, id, bucket
"""
LABELED_EXAMPLES_SQL = f"""
WITH c AS (SELECT *, 250 AS nf FROM {example_rows_sql('tweets')}), f AS {bucket_counts_sql('c')}
SELECT c.id, c.label, list_transform(f.fs, lambda x: struct_pack(bucket := x.b::INT, count := x.n)) AS features
FROM c JOIN f ON c.r = f.r
"""
TOP_TOKENS_BY_LABEL_SQL = f"""
WITH p AS (SELECT label, {_tokens_sql('clean')} AS tokens FROM ({cleaned_posts_sql('tweets')})
           WHERE text IS NOT NULL),
n AS (SELECT label, token, count(*) AS occurrences FROM p, unnest(tokens) AS u(token) GROUP BY 1, 2)
SELECT label, CAST(rank AS INT) AS rank, token, occurrences FROM (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY occurrences DESC, token) AS rank FROM n) WHERE rank <= 20
"""
WEAK_LABEL_SQL = f"SELECT id, score, label FROM ({LABELLED_POSTS_SQL})"
LOWERCASE_TEXT_SQL = "SELECT id, lower(text) AS text_out FROM tweets"
MASK_URLS_SQL = "SELECT id, regexp_replace(text, 'https://t[^\\n\\r]co/[A-Za-z0-9_]*', 'url', 'g') AS text_out FROM tweets"
MASK_MENTIONS_SQL = "SELECT id, regexp_replace(text, '@[A-Za-z0-9_]*', 'username', 'g') AS text_out FROM tweets"
STRIP_SPECIAL_SQL = "SELECT id, regexp_replace(text, '[^A-Za-z #]', ' ', 'g') AS text_out FROM tweets"


def lowercase_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _map_text(spark, tables_dir, T.lowercase)


def mask_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _map_text(spark, tables_dir, T.mask_urls)


def mask_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _map_text(spark, tables_dir, T.mask_mentions)


def fold_accents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _map_text(spark, tables_dir, T.fold_accents)


def strip_special(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _map_text(spark, tables_dir, T.strip_special)


def fold_and_strip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _map_text(spark, tables_dir, T.fold_and_strip)


def _masked_ascii(text):
    return T.fold_accents(T.mask_mentions(T.mask_urls(T.lowercase(text))))


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop words blanked from lower-cased, masked, ASCII-folded text."""
    lex = common.lexicon(spark, tables_dir)
    return _map_text(spark, tables_dir, lambda t: T.remove_words(_masked_ascii(t), lex.stopwords))


def remove_elisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elision prefixes blanked from lower-cased, masked, ASCII-folded text."""
    lex = common.lexicon(spark, tables_dir)
    return _map_text(spark, tables_dir, lambda t: T.remove_words(_masked_ascii(t), lex.prefixes))


def remove_literals(spark: SparkSession, tables_dir: str, kind: str = SMILEYS) -> DataFrame:
    """Every term of one lexicon kind blanked from the raw text, in list order."""
    terms = common.lexicon(spark, tables_dir).terms(kind)
    df = _texts(spark, tables_dir).withColumn("hits", find_terms("text", terms))
    return df.select("id", remove_found(F.col("text"), F.col("hits"), terms).alias("text_out"))


def extract_emojis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emojis found in each post, in lexicon order, and the text with them blanked."""
    lex = common.lexicon(spark, tables_dir)
    df = cleaning.extract_emojis(_texts(spark, tables_dir), lex)
    return df.select("id", hit_words(F.col("emoji_hits")).alias("emojis"),
                     F.col("after_emojis").alias("text_out"))


def extract_smileys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smileys found after emoji removal, and that text with them blanked."""
    lex = common.lexicon(spark, tables_dir)
    df = cleaning.extract_smileys(cleaning.extract_emojis(_texts(spark, tables_dir), lex), lex)
    return df.select("id", hit_words(F.col("smiley_hits")).alias("smileys"),
                     F.col("after_smileys").alias("text_out"))


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned text plus the emojis and smileys the cleaning removed."""
    lex = common.lexicon(spark, tables_dir)
    df = cleaning.annotate_text(_texts(spark, tables_dir), lex)
    return df.select("id", "clean", hit_words(F.col("emoji_hits")).alias("emojis"),
                     hit_words(F.col("smiley_hits")).alias("smileys"))


def tokenize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    lex = common.lexicon(spark, tables_dir)
    df = cleaning.annotate_text(_texts(spark, tables_dir), lex)
    return df.select("id", T.tokenize_clean(F.col("clean")).alias("tokens"))


def lexicon_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per post row and lexicon row found in it, with the row's weight."""
    return matches(_texts(spark, tables_dir), common.lexicon(spark, tables_dir))


def lexicon_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = with_scores(_texts(spark, tables_dir), common.lexicon(spark, tables_dir))
    return df.select("id", "score")


def signed_lexicon_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = with_scores(_texts(spark, tables_dir), common.lexicon(spark, tables_dir))
    return df.select("id", "signed_score")


def weak_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = with_scores(_texts(spark, tables_dir), common.lexicon(spark, tables_dir))
    return df.select("id", "score", "label")


def emoticon_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts containing each emoji and smiley lexicon row, zeros included."""
    return usage(_texts(spark, tables_dir), read_table(spark, tables_dir, "lexicon"),
                 common.lexicon(spark, tables_dir))


def _examples(spark: SparkSession, tables_dir: str, num_features: int) -> DataFrame:
    lex = common.lexicon(spark, tables_dir)
    texts = common.posts(spark, tables_dir, "id", "text", text_required=True)
    df = with_scores(texts, lex).withColumn("tokens", T.tokenize_clean(F.col("clean")))
    return with_hashed_counts(df.select("id", "label", "tokens"), "tokens", num_features)


def hash_features(spark: SparkSession, tables_dir: str, num_features: int = 250) -> DataFrame:
    """One row per post row and non-empty hash bucket of its cleaned tokens."""
    df = _examples(spark, tables_dir, num_features)
    pairs = df.select("id", explode_rows(F.col("features")).alias("f")).where(F.col("f").isNotNull())
    return pairs.select("id", F.col("f.bucket").alias("bucket"), F.col("f.count").alias("count"))


def labeled_examples(spark: SparkSession, tables_dir: str, num_features: int = 250) -> DataFrame:
    """Weak label plus bucket counts of the cleaned words, per post row with text."""
    return _examples(spark, tables_dir, num_features).select("id", "label", "features")


def top_tokens_by_label(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent cleaned words under each weak label.

    Token counts are partially aggregated per (label, token) before the shuffle, and the
    ``row_number() <= k`` filter is applied per partition before the final ranking.
    """
    lex = common.lexicon(spark, tables_dir)
    texts = common.posts(spark, tables_dir, "id", "text", text_required=True)
    df = with_scores(texts, lex).withColumn("tokens", T.tokenize_clean(F.col("clean")))
    counts = (df.select("label", explode_rows(F.col("tokens")).alias("token")).where(F.col("token").isNotNull())
              .groupBy("label", "token").agg(F.count(F.lit(1)).alias("occurrences")))
    w = Window.partitionBy("label").orderBy(F.desc("occurrences"), F.asc("token"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("label", F.col("rank").cast("int"), "token", "occurrences"))
