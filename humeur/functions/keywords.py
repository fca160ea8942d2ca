"""Keyword matching between post text and tracked subjects.

Text and keywords are put in Unicode NFC and lower-cased. A text's tokens are maximal
runs of letters, digits, combining marks, ``_``, ``#`` and ``@``. A keyword is split at
spaces into words and matches when every word ``w`` equals some token ``t``, or ``t`` is
``#w`` or ``@w``; a word that itself starts with ``#`` needs that exact token. A subject
matches when any of its keywords does; a subject without keywords matches every row, and
a null keyword matches nothing.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from humeur.functions.sql_literals import quoted_name, sql_string
from humeur.functions.unicode import to_nfc

TOKEN_PATTERN = r"[\p{L}\p{Nd}\p{M}_#@]+"


def normalise_keyword(keyword: str) -> str:
    return unicodedata.normalize("NFC", keyword).lower()


def keyword_words(keyword: str) -> list[str]:
    return [w for w in normalise_keyword(keyword).split(" ") if w]


def text_tokens(text: Column) -> Column:
    """Match tokens of ``text``: NFC, lower-case, then runs of token characters."""
    return F.regexp_extract_all(F.lower(to_nfc(text)), F.lit(TOKEN_PATTERN), 0)


def word_variants(word: str) -> list[str]:
    return [word] if word.startswith("#") else [word, "#" + word, "@" + word]


def keyword_sql(tokens: str, keyword: str) -> str:
    """SQL condition: every word of ``keyword`` is among the ``tokens`` column's tokens
    (or its # / @ forms); false for null tokens."""
    column = quoted_name(tokens)
    conds = [f"{column} IS NOT NULL"]
    for word in keyword_words(keyword):
        variants = ", ".join(sql_string(v) for v in word_variants(word))
        conds.append(f"coalesce(arrays_overlap({column}, array({variants})), false)")
    return "(" + " AND ".join(conds) + ")"


def subject_sql(tokens: str, keywords: Sequence[str | None]) -> str:
    """SQL condition: any keyword matches; a subject without keywords matches every row."""
    if not keywords:
        return "true"
    return "(" + " OR ".join("false" if k is None else keyword_sql(tokens, k) for k in keywords) + ")"


def keyword_matches(tokens: str, keyword: str) -> Column:
    return F.expr(keyword_sql(tokens, keyword))


def subject_matches(tokens: str, keywords: Sequence[str | None]) -> Column:
    """Whether any keyword matches the token column ``tokens``."""
    return F.expr(subject_sql(tokens, keywords))
