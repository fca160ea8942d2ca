"""Influence of accounts on each subject, from who mentions whom.

An account's influence is what the accounts that mention it pass on: 85 % of their own,
split evenly over all whom they mention. The rest, and the influence of accounts that
mention nobody, is shared by all accounts of the subject alike. Giving every account the
same share leaves the proportions as they are, so the rounds only add up what mentions pass
on, starting from 1 for every account, and the sums are scaled at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from humeur.session import stored

DAMPING = 0.85
ROUNDS = 10
SETTLED = 1e-3
"""Rounds between two looks at the scores, and the relative change between them below which
they have settled. What later rounds add is less than a quarter of that change."""


def account_influence(accounts: DataFrame, mentions: DataFrame) -> DataFrame:
    """``mentioned_by`` and ``influence`` per ``subject_id`` and ``user_id`` of ``accounts``.

    ``mentions`` has distinct (subject_id, source, target) with different accounts. Influence
    sums to 1 per subject.
    """
    named = mentions.groupBy("subject_id", "source").agg(F.count(F.lit(1)).alias("named"))
    shares = stored(mentions.join(named, ["subject_id", "source"])
                    .select("subject_id", "source", "target", (F.lit(DAMPING) / F.col("named")).alias("share")), "mention_shares")
    own = stored(accounts.select("subject_id", "user_id", F.lit(1.0).alias("score")), "accounts")
    scores, change = own, 1.0
    while change > SETTLED:
        before = scores
        for _ in range(ROUNDS):
            given = (shares.join(scores.withColumnRenamed("user_id", "source"), ["subject_id", "source"])
                     .select("subject_id", F.col("target").alias("user_id"), (F.col("share") * F.col("score")).alias("score")))
            scores = own.unionByName(given).groupBy("subject_id", "user_id").agg(F.sum("score").alias("score"))
        scores = stored(scores, "influence")
        both = scores.join(before.withColumnRenamed("score", "before"), ["subject_id", "user_id"])
        change = both.agg(F.max((F.col("score") - F.col("before")) / F.col("score"))).first()[0] or 0.0
    totals = scores.groupBy("subject_id").agg(F.sum("score").alias("total"))
    counts = mentions.groupBy("subject_id", F.col("target").alias("user_id")).agg(F.count(F.lit(1)).alias("mentioned_by"))
    return (scores.join(totals, "subject_id").join(counts, ["subject_id", "user_id"], "left")
            .select("subject_id", "user_id", F.coalesce("mentioned_by", F.lit(0)).cast("bigint").alias("mentioned_by"),
                    (F.col("score") / F.col("total")).alias("influence")))
