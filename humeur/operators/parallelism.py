"""Keep costly expressions where they are written, so that Spark evaluates them once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_rows(array: Column) -> Column:
    """``explode`` for arrays computed by costly expressions.

    For a plain ``explode`` Catalyst infers a ``size(array) > 0`` filter and pushes it
    below the projections, so the costly array would be computed
    twice, the first time in the scan tasks. ``explode_outer`` carries no inferred
    filter; callers drop its null row with ``where(col.isNotNull())`` on the generated
    column, which cannot move below the generator.
    """
    return F.explode_outer(array)


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """``df.where(condition)`` for a costly condition (model scoring, keyword matching).

    A deterministic filter is pushed through projections down to the scan, which would
    evaluate the condition twice when it reuses a projected expression. Evaluating it inside a
    generator keeps it where it is written.
    """
    marker = "_keep_row"
    flagged = df.select("*", F.explode_outer(F.when(condition, F.array(F.lit(True)))).alias(marker))
    return flagged.where(F.col(marker).isNotNull()).drop(marker)
