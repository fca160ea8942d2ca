"""Mixing sources to target weights, with exact quotas of blocks for every output shard.

The documents of a source are laid out in a random order, by a hash, and cut into blocks:
equal slices of the hash's range. A source's target says how many passes over all of its
blocks the mix takes and how far the last pass goes. A splitting tree deals the blocks to
the output shards: at each node the blocks of every source are divided between the two
halves of the shards by a multivariate hypergeometric draw, so each shard gets a random
sample of the whole mix, of exact size, and no block goes to two shards. The plan is a
table with a row per source. Only the tree runs on the driver, over a bounded number of
groups of sources; a random order within each group then deals its sources' blocks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from humeur.llm.tables import keep, read_corpus_table

WEIGHTS = (5.0, 2.0, 1.0)
"""Weights of the sources in code-point order, nulls last, repeating."""

SHARE = 1.5
"""Size of the mix, as a share of all documents' words."""

MOST_PASSES = 2.0
"""No source, and no document, enters more often than this."""

BLOCK_BITS = 10
"""A source has up to 2 to this power blocks, but no more than documents."""

MOST_BLOCKS = 400_000_000
"""Blocks of all sources together; the draws are not defined for 1,000,000,000 or more in two passes."""

GROUPS = 1_000
"""Groups of sources that the splitting tree tells apart; up to so many sources have one each."""


def word_count(text: Column) -> Column:
    """Words (runs of anything but ASCII white space) of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def with_targets(sources: DataFrame, total: float, most: float = MOST_PASSES) -> DataFrame:
    """``sources`` (``source_size``, ``weight``) with the words to take of each as ``target``:
    ``total`` shared by weight, but at most ``most`` times a source's size, with the excess
    shared again among the others."""
    limit, share, over, known = most * F.col("source_size"), F.lit(0.0), F.lit(False), -1
    while True:
        full, used, weights = sources.agg(F.count_if(over), F.sum(F.when(over, limit)), F.sum(F.when(~over, F.col("weight")))).first()
        if full <= known or not weights:
            return sources.withColumn("target", F.when(over, limit).otherwise(share))
        known, share = full, (total - (used or 0.0)) * F.col("weight") / weights
        over = limit < share


def deal_blocks(quotas: np.ndarray, shards: int, seed: int = 0) -> np.ndarray:
    """How many blocks of each source each shard gets (``shards`` x sources).

    Every node of the tree splits what it has between two halves of its shards, in
    proportion to their number, by drawing without replacement.
    """
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    size = int(quotas.sum()) * left // shards
    draw = np.random.default_rng([seed, shards]).multivariate_hypergeometric(quotas, size, method="marginals")
    return np.concatenate((deal_blocks(draw, left, 2 * seed + 1), deal_blocks(quotas - draw, shards - left, 2 * seed + 2)))


def _with_owners(plan: DataFrame, shards: int) -> DataFrame:
    """``plan`` with ``owners``, the shard of each of the ``quota`` blocks drawn of a source."""
    plan = plan.withColumn("group", F.col("number") % GROUPS)
    quotas = sorted(tuple(row) for row in plan.groupBy("group").agg(F.sum("quota")).collect())
    ends = np.cumsum(deal_blocks(np.array([quota for _, quota in quotas], np.int64), shards), axis=0).T.tolist()
    groups = plan.sparkSession.createDataFrame([(group, own) for (group, _), own in zip(quotas, ends, strict=True)],
                                               "group bigint, ends array<bigint>")
    order = Window.partitionBy("group").orderBy(F.xxhash64("number", "drawn"), "number", "drawn")
    dealt = (plan.where("quota > 0").select("group", "number", F.explode(F.expr("sequence(0, quota - 1)")).alias("drawn"))
             .withColumn("rank", F.row_number().over(order)).join(F.broadcast(groups), "group")
             .select("number", "drawn", F.expr("size(filter(ends, e -> e < rank))").alias("shard"))
             .groupBy("number").agg(F.array_sort(F.collect_list(F.struct("drawn", "shard"))).getField("shard").alias("owners")))
    return plan.join(dealt, "number", "left")


def _block(place: Column) -> Column:
    """The slice of the hash's range that a place lies in, of a source with ``bits``."""
    return F.call_function("shiftrightunsigned", place, 63 - F.col("bits")).cast("int")


def _numbered(sources: DataFrame) -> DataFrame:
    """``sources`` with their ``number`` in code-point order, nulls last."""
    rows = keep(sources.orderBy(F.col("source").isNull(), "source").withColumn("row", F.monotonically_increasing_id()), "sources")
    rows = rows.withColumns({"part": F.shiftright("row", 33), "number": F.col("row").bitwiseAND(F.lit((1 << 33) - 1))})
    parts = rows.groupBy("part").count().withColumn("before", F.sum("count").over(Window.orderBy("part")) - F.col("count"))
    return rows.join(F.broadcast(parts), "part").withColumn("number", F.col("number") + F.col("before")).drop("part", "row", "count", "before")


def placed(docs: DataFrame) -> DataFrame:
    """``docs`` with their ``size`` in words and their ``place`` (0 to 2**63 - 1) in a
    random order that is the same in every run."""
    return docs.withColumns({"size": word_count(F.col("text")),
                             "place": F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)})


def plan_mix(sized: DataFrame, shards: int) -> DataFrame:
    """One row per source of ``sized`` (``source``, ``place``, ``size``).

    ``source_size`` and ``target`` in words; ``passes``, the number of whole passes; the
    last pass takes the documents placed before ``cut``, without the one at ``left_out`` and
    with the one at ``added`` (either may be null); ``last_block``, the last block it takes;
    ``owners``, the shard of each block, pass after pass; ``bits``, the binary logarithm of
    the number of blocks.
    """
    sources = _numbered(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n")))
    weight = F.get(F.array(*map(F.lit, WEIGHTS)), (F.col("number") % len(WEIGHTS)).cast("int"))
    sources = keep(sources.withColumn("weight", weight), "sources")
    count, total = sources.agg(F.count(F.lit(1)), F.sum("source_size")).first()
    bits = min(BLOCK_BITS, (MOST_BLOCKS // max(count, 1)).bit_length() - 1)
    goals = keep(with_targets(sources, SHARE * (total or 0))
                 .withColumn("words", F.rint("target").cast("bigint"))
                 .withColumn("passes", F.expr("cast(words div greatest(source_size, 1) as int)"))
                 .withColumn("due", F.expr("words - passes * source_size"))
                 .withColumn("bits", F.least(F.lit(bits), F.length(F.bin("n")) - 1))
                 .select("source", "number", "source_size", "target", "passes", "due", "bits"), "mix")

    # The block, and the place in it, at which each source's words are used up: the documents
    # before it are ``short`` words too few, and with the one there ``over`` too many.
    def used_up(sizes: DataFrame, place: str) -> DataFrame:
        before = F.sum("size").over(Window.partitionBy("own").orderBy(place)) - F.col("size")
        return sizes.withColumn("before", before).where("before < due AND before + size >= due")

    edges = goals.where("due > 0").select(F.col("source").alias("own"), "due", "bits")
    blocks = (sized.join(edges, F.col("source").eqNullSafe(F.col("own")))
              .groupBy("own", "due", "bits", _block(F.col("place")).alias("last_block")).agg(F.sum("size").alias("size")))
    last = keep(used_up(blocks, "last_block").select("own", "bits", "last_block", F.expr("due - before").alias("due")), "mix")
    places = (sized.join(last, F.col("source").eqNullSafe(F.col("own")) & (_block(F.col("place")) == F.col("last_block")))
              .groupBy("own", "last_block", "due", "place").agg(F.sum("size").alias("size")))
    cuts = keep(used_up(places, "place").select("own", "last_block", F.col("place").alias("cut"), F.expr("due - before").alias("short"),
                                                F.expr("before + size - due").alias("over")), "mix")
    # One document more, or the one at the cut in exchange for one before it: whichever
    # comes nearest to the target, if any is nearer than no change.
    miss = F.when(F.col("place") >= F.col("cut"), F.abs(F.col("size") - F.col("short"))).otherwise(F.abs(F.col("size") - F.col("over")))
    nearest = (sized.groupBy("source", "place").agg(F.sum("size").alias("size"))
               .join(cuts, F.col("source").eqNullSafe(F.col("own"))).withColumn("miss", miss).where("miss < short")
               .groupBy(F.col("own").alias("mended")).agg(F.min(F.struct("miss", "place")).alias("best")))
    found = cuts.join(nearest, F.col("own").eqNullSafe(F.col("mended")), "left").select(
        "own", "last_block", "cut", F.when(F.col("best").isNotNull(), F.greatest("best.place", "cut")).alias("added"),
        F.when(F.col("best.place") < F.col("cut"), F.col("best.place")).alias("left_out"))
    plan = (goals.join(found, F.col("source").eqNullSafe(F.col("own")), "left").drop("own", "due")
            .withColumn("quota", F.expr("passes * shiftleft(1, bits) + coalesce(last_block + 1, 0)")))
    return keep(_with_owners(keep(plan, "mix"), shards).drop("number", "group", "quota"), "mix")


def _planned(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with their source's plan, and ``part``, the words that the last pass takes."""
    plan = plan.withColumnRenamed("source", "own")
    part = F.when(F.expr("(place < cut AND NOT place <=> left_out) OR place <=> added"), F.col("size")).otherwise(0)
    return rows.join(plan, F.col("source").eqNullSafe(F.col("own"))).withColumn("part", part)


def deal_documents(docs: DataFrame, plan: DataFrame, shards: int) -> DataFrame:
    """The rows of ``docs`` that ``plan`` takes, each in its shard's partition, shuffled there."""
    wrapped = placed(docs).select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "source", "place", "size")
    times = F.sequence(F.lit(0), F.col("passes") - F.when(F.col("part") > 0, 0).otherwise(1))
    # An added document may lie behind the last block, and then goes with that one.
    block = F.when(F.col("turn") == F.col("passes"), F.least(_block(F.col("place")), "last_block")).otherwise(_block(F.col("place")))
    taken = (_planned(wrapped, plan).where("size > 0 AND (passes > 0 OR part > 0)")
             .withColumn("turn", F.explode(times)).withColumn("shard", F.get("owners", F.expr("turn * shiftleft(1, bits)") + block)))
    return (taken.select("row", "shard", F.xxhash64("place", "turn").alias("draw")).repartitionById(shards, F.col("shard"))
            .sortWithinPartitions("shard", "draw").select("row.*"))


def mix_documents(docs: DataFrame, shards: int = 64) -> DataFrame:
    """The mix itself: rows of ``docs`` in their own columns, dealt to ``shards``
    partitions and shuffled within each.

    A document appears, whole, once for every pass that takes it. A source gets as near to
    its target as exchanging one document can bring it. Documents without words don't appear.
    """
    return deal_documents(docs, plan_mix(keep(placed(docs).select("source", "place", "size"), "sizes"), shards), shards)


def mix_report(docs: DataFrame, shards: int = 64) -> DataFrame:
    """What the mix holds of each document: ``doc_id``, ``size`` in words, ``source_size``,
    ``target`` (its source's), and ``taken``, its words in the mix with repeats counted.

    The words are counted in the shuffled shards of the real mix. Null sources are one source, the
    last. Null texts have size 0. Repeated rows are documents of their own and are taken
    alike.
    """
    key = ["doc_id", "source", "place"]
    sized = keep(placed(docs).select(*key, "size"), "sizes")
    plan = plan_mix(sized, shards)
    mixed = deal_documents(placed(docs).select(*key, "text"), plan, shards)
    held = keep(mixed.select(*key, word_count(F.col("text")).alias("words")), "mixed")
    found = (sized.select(*key, "size", F.lit(1).alias("copies"), F.lit(0).cast("bigint").alias("words"))
             .union(held.select(*key, F.lit(0).cast("bigint"), F.lit(0), "words"))
             .groupBy(key).agg(F.max("size").alias("size"), F.sum("copies").cast("int").alias("copies"), F.sum("words").alias("words")))
    goals = plan.select(F.col("source").alias("own"), "source_size", "target")
    return (found.join(goals, F.col("source").eqNullSafe(F.col("own")))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("doc_id", "size", "source_size", "target", F.expr("words div copies").alias("taken")))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of all documents holds of each; see ``mix_report``."""
    return mix_report(read_corpus_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))
