"""Compaction changes what is stored, never what readers see (extra batches made up for the tests)."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from humeur.operators.archive import resolve_archive
from humeur.plans import archive as plans
from humeur.sources.schema import ARCHIVE_CELLS, TABLE_SCHEMAS
from tests.helpers import rows


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _order(row):
    """Rank of a version: batch, time of writing, then cells, null lowest."""
    return (row["batch_id"], row["written_at"], *[(row[c] is not None, row[c] or "") for c in ARCHIVE_CELLS])


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_one_row_per_post(spark, request, folder):
    tables = request.getfixturevalue(folder)
    best = {}
    for row in rows(tables, "tweet_archive"):
        if row["id"] not in best or _order(row) > _order(best[row["id"]]):
            best[row["id"]] = row
    found = plans.compact_archive(spark, tables).collect()
    assert len(found) == len(best)
    for row in found:
        expected = best[row["id"]]
        assert row["batch_id"] == expected["batch_id"]
        assert tuple(row[c] for c in ARCHIVE_CELLS) == tuple(expected[c] for c in ARCHIVE_CELLS)


@pytest.fixture
def growing(spark, odd):
    """An archive in two appended parts, and a third part that comes later with the lowest numbers."""
    root = tempfile.mkdtemp(prefix="archive-")
    given = spark.read.schema(TABLE_SCHEMAS["tweet_archive"]).parquet(f"{odd}/tweet_archive.parquet")
    late = given.where("id % 3 = 0").withColumn("batch_id", F.lit(-1).cast("bigint")).withColumn("text", F.lit("late"))
    given.where("id % 2 = 0").write.mode("append").parquet(root)
    given.where("id % 2 <> 0").write.mode("append").parquet(root)
    newer = late.where("id % 5 = 0").withColumn("batch_id", F.lit(10**9).cast("bigint"))
    return root, late.unionByName(newer)
