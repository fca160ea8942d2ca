"""Emoticon scores and weak labels.

A matched lexicon row weighs ``pos + neg`` (32-bit), so the score measures emotional
intensity, not polarity: a sad smiley scores high. ``signed`` weighs ``pos - neg``.
Scores sum the matched rows in 64-bit; a post without emoticons scores 0.0 and is
labelled 0.0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from humeur.functions.lexicon import Lexicon, sum_weights, weak_label
from humeur.operators.cleaning import annotate_text
from humeur.operators.parallelism import explode_rows


def with_scores(df: DataFrame, lexicon: Lexicon, text: str = "text",
                low: float = 0.25, high: float = 0.3) -> DataFrame:
    """Add the cleaning columns plus ``score``, ``signed_score`` and ``label``."""
    df = annotate_text(df, lexicon, text)
    hits = F.concat(F.col("emoji_hits"), F.col("smiley_hits"))
    df = df.withColumns({"score": sum_weights(hits, "weight"),
                         "signed_score": sum_weights(hits, "signed")})
    return df.withColumn("label", weak_label(F.col("score"), low, high))


def lexicon_matches(df: DataFrame, lexicon: Lexicon, key: str = "id", text: str = "text") -> DataFrame:
    """One row per post row and lexicon row found in it: key, kind, ord, word, weight."""
    hits = annotate_text(df.select(key, text), lexicon, text).select(
        key, explode_rows(F.concat(F.col("emoji_hits"), F.col("smiley_hits"))).alias("hit"))
    return hits.where(F.col("hit").isNotNull()).select(key, "hit.kind", "hit.ord", "hit.word", "hit.weight")


def emoticon_usage(posts: DataFrame, lexicon_table: DataFrame, lexicon: Lexicon,
                   text: str = "text") -> DataFrame:
    """Posts containing each emoji and smiley lexicon row, zero counts included.

    The per-row hits are counted with a partial (map-side) aggregation keyed by the
    lexicon row, so a very common emoticon does not concentrate rows in one task; the
    small lexicon table then joins the counts.
    """
    hits = annotate_text(posts.select(text), lexicon, text).select(
        explode_rows(F.concat(F.col("emoji_hits"), F.col("smiley_hits"))).alias("hit"))
    counts = hits.where(F.col("hit").isNotNull()).groupBy(F.col("hit.kind").alias("kind"), F.col("hit.ord").alias("ord")).count()
    rows = lexicon_table.where(F.col("kind").isin("emojis", "smileys")).select("kind", "ord", "word")
    return (rows.join(F.broadcast(counts), ["kind", "ord"], "left")
            .select("kind", "ord", "word", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("posts")))
