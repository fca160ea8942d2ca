"""The post archive: flattened posts keyed by id, written once per micro-batch.

Writers only append; the current archive is resolved on read, one row per id. Resolution
is a group-by on ``id`` with a ``max`` over one ordering struct, which Spark aggregates
partially on the map side: a post delivered (or rewritten) many times is reduced before
the shuffle instead of landing whole in one task, as a window function would do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from humeur.sources.schema import ARCHIVE_CELLS


def latest_by(df: DataFrame, key: str, order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` columns, compared in turn
    (nulls lowest), ties broken by the ``payload`` columns in turn."""
    ranked = F.struct(*[F.col(c).alias(f"_order{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in payload])
    best = df.groupBy(key).agg(F.max(ranked).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in payload])


def resolve_archive(archive: DataFrame) -> DataFrame:
    """The current archive: per id, the greatest ``batch_id``, then ``written_at``, then
    the greatest cells compared in column order."""
    return latest_by(archive, "id", ["batch_id", "written_at"], ARCHIVE_CELLS)


def latest_versions(archive: DataFrame) -> DataFrame:
    """The archive rows that ``resolve_archive`` picks, with their batch and time of writing."""
    written = ["batch_id", "written_at"]
    return latest_by(archive, "id", written, [*written, *ARCHIVE_CELLS])


def archive_texts(archive: DataFrame, *others: str) -> DataFrame:
    """(id, text) of the current archive rows whose text cell was written, with ``others`` of
    the cells before ``text``.

    Ties are broken in column order, so no cell after ``text`` can change it or is read.
    """
    cells = ARCHIVE_CELLS[:ARCHIVE_CELLS.index("text") + 1]
    latest = latest_by(archive, "id", ["batch_id", "written_at"], cells)
    return latest.select("id", "text", *others).where(F.col("text").isNotNull())
