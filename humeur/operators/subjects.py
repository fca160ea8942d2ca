"""Assign posts to tracked subjects by keyword.

The tracked-subject table is configuration: it is collected once, checked against a size
bound, and compiled into one boolean expression per subject. Matching is then a narrow
projection over each post's token array followed by an ``explode`` of the matched subject
ids: no join and no shuffle, so a subject that matches every post (or a third of them)
costs no more than any other, and the same code serves batch and streaming input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from humeur.functions.keywords import keyword_sql, subject_sql, text_tokens
from humeur.functions.sql_literals import sql_string
from humeur.operators.parallelism import explode_rows

# Largest number of keywords bound into a plan. More is an error, never a partial match.
MAX_KEYWORDS = 100_000


@dataclass(frozen=True)
class Subject:
    subject_id: int
    subject: str
    keywords: tuple[str | None, ...]
    active: bool


def load_subjects(tracked_subjects: DataFrame, only_active: bool = False) -> list[Subject]:
    """Collect the tracked subjects, in ``subject_id`` order."""
    df = tracked_subjects.select("subject_id", "subject", "keywords", "active")
    if only_active:
        df = df.where(F.col("active"))
    rows = df.limit(MAX_KEYWORDS + 1).collect()
    if len(rows) > MAX_KEYWORDS or sum(len(r["keywords"] or []) for r in rows) > MAX_KEYWORDS:
        raise ValueError(f"more than {MAX_KEYWORDS} tracked subjects or keywords")
    return sorted((Subject(r["subject_id"], r["subject"], tuple(r["keywords"] or ()), bool(r["active"])) for r in rows),
                  key=lambda s: s.subject_id)


def subject_by_id(subjects: list[Subject], subject_id: int) -> Subject:
    for s in subjects:
        if s.subject_id == subject_id:
            return s
    raise KeyError(f"no tracked subject with id {subject_id}")


def matched_subject_ids(tokens: str, subjects: list[Subject]) -> Column:
    """``array<bigint>`` of the subjects whose keywords match the token column ``tokens``."""
    if not subjects:
        return F.array().cast("array<bigint>")
    flags = ", ".join(f"named_struct('id', CAST({int(s.subject_id)} AS BIGINT), 'hit', {subject_sql(tokens, s.keywords)})"
                      for s in subjects)
    return F.expr(f"transform(filter(array({flags}), f -> f.hit), f -> f.id)")


def tag_subjects(df: DataFrame, subjects: list[Subject], text: str = "text") -> DataFrame:
    """One row per input row and subject it matches, with a ``subject_id`` column."""
    tokens = df.withColumn("_match_tokens", text_tokens(F.col(text)))
    tagged = tokens.withColumn("subject_id", explode_rows(matched_subject_ids("_match_tokens", subjects)))
    return tagged.where(F.col("subject_id").isNotNull()).drop("_match_tokens")


def matched_keywords(tokens: str, subjects: list[Subject]) -> Column:
    """``array<struct<subject_id, keyword>>`` of every single keyword that matches."""
    pairs = [f"named_struct('subject_id', CAST({int(s.subject_id)} AS BIGINT), 'keyword', {sql_string(k)}, "
             f"'hit', {keyword_sql(tokens, k)})"
             for s in subjects for k in dict.fromkeys(s.keywords) if k is not None]
    if not pairs:
        return F.array().cast("array<struct<subject_id:bigint,keyword:string>>")
    return F.expr(f"transform(filter(array({', '.join(pairs)}), p -> p.hit), "
                  f"p -> named_struct('subject_id', p.subject_id, 'keyword', p.keyword))")
