"""Clean post text the way the sentiment trainer and scorer do.

``annotate_text`` adds, in one narrow pass with no shuffle:

* ``emoji_hits`` — emoji lexicon rows found in the original text;
* ``after_emojis`` — the text with those emojis blanked, in list order;
* ``smiley_hits`` — smiley lexicon rows found in ``after_emojis``;
* ``after_smileys`` — ``after_emojis`` with the smileys blanked;
* ``clean`` — lower-cased, links and handles masked, folded to ASCII, stop words and
  elision prefixes removed as whole words, and everything but ``[A-Za-z #]`` replaced by
  a space.

Each stage is its own projection so a stage used twice is computed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from humeur.functions import text as T
from humeur.functions.lexicon import Lexicon, find_terms, remove_found

CLEANING_COLUMNS = ("emoji_hits", "after_emojis", "smiley_hits", "after_smileys", "clean")


def extract_emojis(df: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Add ``emoji_hits`` (emoji rows found in ``text``) and ``after_emojis`` (blanked)."""
    df = df.withColumn("emoji_hits", find_terms(text, lexicon.emojis))
    return df.withColumn("after_emojis", remove_found(F.col(text), F.col("emoji_hits"), lexicon.emojis))


def extract_smileys(df: DataFrame, lexicon: Lexicon, text: str = "after_emojis") -> DataFrame:
    """Add ``smiley_hits`` (case-sensitive smiley rows found) and ``after_smileys``."""
    df = df.withColumn("smiley_hits", find_terms(text, lexicon.smileys))
    return df.withColumn("after_smileys", remove_found(F.col(text), F.col("smiley_hits"), lexicon.smileys))


def normalise_words(text: Column, lexicon: Lexicon) -> Column:
    """The steps after emoticon removal as one expression: lower-case, mask, fold, remove
    words, strip (see ``normalise_stages`` for the staged form used on DataFrames)."""
    text = T.mask_mentions(T.mask_urls(T.lowercase(text)))
    text = T.fold_accents(text)
    text = T.remove_words(text, lexicon.stopwords)
    text = T.remove_words(text, lexicon.prefixes)
    return T.strip_special(text)


def normalise_stages(df: DataFrame, lexicon: Lexicon, source: str, out: str) -> DataFrame:
    """Add ``out``: ``source`` after the steps that follow emoticon removal.

    Every regex pass decodes and re-encodes the whole text, so passes are skipped where a
    cheap byte test shows they cannot match: link masking needs ``https://t``, handle
    masking ``@``, ASCII folding a non-ASCII character, and each elision pass its prefix.
    """
    text = T.lowercase(F.col(source))
    text = T.guarded(text, lambda t: F.contains(t, F.lit("https://t")), T.mask_urls)
    text = T.guarded(text, lambda t: F.contains(t, F.lit("@")), T.mask_mentions)
    text = T.guarded(text, lambda t: ~T.is_ascii(t), T.fold_accents)
    for words in (lexicon.stopwords, lexicon.prefixes):
        for guard, pattern in T.whole_word_steps(words):
            def step(t, p=pattern):
                return F.regexp_replace(t, p, " ")
            if guard is None:
                text = step(text)
            else:
                text = T.guarded(text, lambda t, g=guard: F.contains(t, F.lit(g)), step)
    return df.withColumn(out, T.strip_special(text))


def annotate_text(df: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Add the cleaning columns (see module docstring) for column ``text``."""
    df = extract_smileys(extract_emojis(df, lexicon, text), lexicon, "after_emojis")
    return normalise_stages(df, lexicon, "after_smileys", "clean")


def with_tokens(df: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Add the cleaning columns and ``tokens``, the cleaned words in order."""
    return annotate_text(df, lexicon, text).withColumn("tokens", T.tokenize_clean(F.col("clean")))
