"""Lexicon lookup inside post text.

A lexicon is small, user-maintained configuration (tens to a few thousand terms). It is
collected once on the driver, checked against a size bound, and bound into the plan as
one array literal, so detection and removal are narrow projections with no shuffle and
no join. Detection tests each term for presence in the text; removal replaces the terms
in list order, one after the other, so overlapping terms behave as in a sequential scan
(``O:-)`` leaves ``O`` once ``:-)`` is gone).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from humeur.functions.sql_literals import quoted_name, sql_float, sql_string, string_array

EMOJIS = "emojis"
SMILEYS = "smileys"
STOPWORDS = "stopwords_fr"
PREFIXES = "prefixs"
SCORED_KINDS = (EMOJIS, SMILEYS)
WORDLIST_KINDS = (STOPWORDS, PREFIXES)

# Largest lexicon bound into a plan as a literal.
MAX_LEXICON_ROWS = 100_000

# Up to this many terms it is faster to search a text for each of them.
FEW_TERMS = 100

HIT_TYPE = "array<struct<kind:string,ord:int,word:string,weight:float,signed:float>>"


@dataclass(frozen=True)
class Term:
    kind: str
    ord: int
    word: str
    weight: float  # pos + neg in 32-bit float, nulls as 0
    signed: float  # pos - neg in 32-bit float, nulls as 0


@dataclass(frozen=True)
class Lexicon:
    """Scored emoticons and word lists, each in ``ord`` order, repeats kept."""

    emojis: tuple[Term, ...]
    smileys: tuple[Term, ...]
    stopwords: tuple[str, ...]
    prefixes: tuple[str, ...]

    @staticmethod
    def weights(lexicon: DataFrame) -> DataFrame:
        """Per-row weights, computed in 32-bit floating point as the scorer uses them."""
        zero = F.lit(0.0).cast("float")
        pos = F.coalesce(F.col("pos"), zero)
        neg = F.coalesce(F.col("neg"), zero)
        return lexicon.select("kind", "ord", "word", "pos", "neg",
                              (pos + neg).cast("float").alias("weight"),
                              (pos - neg).cast("float").alias("signed"))

    @classmethod
    def load(cls, lexicon: DataFrame) -> Lexicon:
        """Collect a lexicon table (kind, ord, word, pos, neg, ...) after a size check."""
        rows = (cls.weights(lexicon)
                .where(F.col("kind").isin(*SCORED_KINDS, *WORDLIST_KINDS))
                .select("kind", "ord", "word", "weight", "signed")
                .limit(MAX_LEXICON_ROWS + 1).collect())
        if len(rows) > MAX_LEXICON_ROWS:
            raise ValueError(f"lexicon has more than {MAX_LEXICON_ROWS} rows; too large to bind into a plan")
        rows = sorted(rows, key=lambda r: (r["kind"], r["ord"]))
        by_kind: dict[str, list] = {k: [] for k in (*SCORED_KINDS, *WORDLIST_KINDS)}
        for r in rows:
            by_kind[r["kind"]].append(r)

        def terms(kind):
            return tuple(Term(kind, r["ord"], r["word"], r["weight"], r["signed"]) for r in by_kind[kind])

        return cls(emojis=terms(EMOJIS), smileys=terms(SMILEYS),
                   stopwords=tuple(r["word"] for r in by_kind[STOPWORDS]),
                   prefixes=tuple(r["word"] for r in by_kind[PREFIXES]))

    def terms(self, kind: str) -> tuple[Term, ...]:
        return {EMOJIS: self.emojis, SMILEYS: self.smileys}[kind]


def _term_sql(t: Term) -> str:
    return (f"named_struct('kind', {sql_string(t.kind)}, 'ord', CAST({int(t.ord)} AS INT), "
            f"'word', {sql_string(t.word)}, 'weight', {sql_float(t.weight)}, 'signed', {sql_float(t.signed)})")


def terms_literal(terms: Sequence[Term]) -> Column:
    """The terms as one ``array<struct<kind, ord, word, weight, signed>>`` literal."""
    if not terms:
        return F.array().cast(HIT_TYPE)
    return F.expr(f"array({', '.join(_term_sql(t) for t in terms)})")


def _find_each(column: str, terms: Sequence[Term]) -> str:
    """Search the text for one term after the other: a compiled ``contains`` for each (a byte
    search, exact per code point in UTF-8), inside whole-stage code generation."""
    cases = ", ".join(f"CASE WHEN contains({column}, {sql_string(t.word)}) THEN {_term_sql(t)} END" for t in terms)
    return f"array_compact(array({cases}))"


def _find_by_first_character(column: str, terms: Sequence[Term]) -> str:
    """Search the text only for terms that start with one of its characters.

    The characters are looked up in a hash set, so a text without any costs the same for
    every size of the lexicon.
    """
    by_first: dict[str, list[Term]] = {}
    for t in terms:
        by_first.setdefault(t.word[0], []).append(t)
    firsts = ", ".join(map(sql_string, by_first))
    groups = ", ".join(f"named_struct('first', {sql_string(first)}, 'terms', array({', '.join(map(_term_sql, own))}))"
                       for first, own in by_first.items())
    found = f"filter(array_distinct(split({column}, '')), c -> c IN ({firsts}))"
    near = f"flatten(transform({found}, c -> filter(array({groups}), g -> g.first = c)[0].terms))"
    return f"array_sort(filter({near}, t -> contains({column}, t.word)))"


def find_terms(text: str, terms: Sequence[Term]) -> Column:
    """Lexicon rows of one kind whose (non-empty) term occurs in column ``text``, in list
    order; null for null text.

    Presence, not frequency: a term repeated in the text is listed once; a term listed in
    two rows is listed twice.
    """
    column = quoted_name(text)
    terms = [t for t in terms if t.word]
    if not terms:
        return F.expr(f"CASE WHEN {column} IS NOT NULL THEN CAST(array() AS {HIT_TYPE}) END")
    find = _find_each if len(terms) <= FEW_TERMS else _find_by_first_character
    return F.expr(f"CASE WHEN {column} IS NOT NULL THEN {find(column, terms)} END")


def replace_each(text: Column, words: Column) -> Column:
    """Replace every occurrence of each word of the array ``words`` by one space, in order."""
    return F.aggregate(words, text, lambda acc, w: F.replace(acc, w, F.lit(" ")))


def remove_found(text: Column, hits: Column, terms: Sequence[Term]) -> Column:
    """``text`` with its found terms (``hits`` from ``find_terms``) blanked in list order.

    Replacing a term inserts a space, which can create an occurrence of a later term only
    if that term contains a space; such terms are then always applied. Every other absent
    term would replace nothing, so only the hits are applied.
    """
    if any(" " in t.word for t in terms):
        return remove_literals(text, [t.word for t in terms])
    return replace_each(text, hit_words(hits))


def remove_literals(text: Column, words: Sequence[str]) -> Column:
    """Replace every occurrence of each word by one space, word after word, in list order."""
    words = [w for w in words if w]
    if not words:
        return text
    spaced = string_array([w for w in words if " " in w])
    present = F.filter(string_array(words), lambda w: F.contains(text, w) | F.array_contains(spaced, w))
    return replace_each(text, present)


def hit_words(hits: Column) -> Column:
    return F.transform(hits, lambda h: h["word"])


def sum_weights(hits: Column, field: str = "weight") -> Column:
    """Sum the 32-bit weights of matched rows in 64-bit, in list order; 0.0 when none."""
    return F.aggregate(hits, F.lit(0.0).cast("double"), lambda acc, h: acc + h[field].cast("double"))


def weak_label(score: Column, low: float = 0.25, high: float = 0.3) -> Column:
    """0.0 below ``low``, 2.0 above ``high``, 1.0 otherwise; both comparisons strict."""
    return (F.when(score < F.lit(low), F.lit(0.0))
            .when(score > F.lit(high), F.lit(2.0))
            .when(score.isNotNull(), F.lit(1.0)))
