"""Near-duplicate documents by a multi-index Hamming join of b-bit MinHash signatures.

A document is the set of its distinct 5-word shingles. Its signature is 32 minima of 16
bits, held as 8 chunks of 4. If two signatures differ in at most ``GUARANTEED`` places,
some chunk of theirs differs in at most one place (pigeonhole), so each document is filed
under every chunk with each of its places left out in turn, and such a pair always meets.
Pairs that meet and are near enough are confirmed on their full shingle sets.

Equal sets are one class from the start. Links serve to find groups, so pairs already known
to be in one group are not confirmed. Each document's nearest partner comes first, then
the pairs still apart. Of a large bucket only small random blocks are paired so far; the
few documents that this leaves outside the bucket's main group are then compared with the
whole bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from humeur.llm.components import connected_components
from humeur.llm.tables import keep, read_corpus_table
from humeur.llm.texts import chunks, mix, word_hashes

SHINGLE_WORDS = 5
CHUNKS, PLACES = 8, 4
GUARANTEED = 2 * CHUNKS - 1
"""Signatures that differ in up to this many of their 32 places always meet."""

FARTHEST = 18
"""Pairs that meet are confirmed up to this distance. Documents with a similarity of 0.75
are 8 places apart on average, and farther than this about once in 10,000 pairs."""

BLOCK = 16
"""Buckets of up to this many documents pair them all."""

SMALL_BLOCK = 4
"""Documents paired with one another in a block of a larger bucket. They meet in many buckets,
so this joins most of a group, and what it leaves apart is compared with the whole bucket."""

TOGETHER = 128
"""Documents from either side that a task compares at once in a large bucket, on average."""

SIGNATURE = [f"s{k}" for k in range(CHUNKS)]


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text of a chunk, sorted, and their offsets.

    A text of fewer than 5 words has one shingle, the whole sequence; one without words has none.
    """
    words, offsets = word_hashes(data, offsets)
    factor = np.uint64(0xD1342543DE82EF95)
    hashes = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
    for k in range(SHINGLE_WORDS):
        hashes = hashes * factor + words[k:len(words) - SHINGLE_WORDS + 1 + k]
    hashes = mix(hashes)
    sets = []
    for start, end in zip(offsets, offsets[1:], strict=False):
        if end - start >= SHINGLE_WORDS:
            sets.append(np.unique(hashes[start:end - SHINGLE_WORDS + 1]))
        elif end > start:
            whole = np.full(1, end - start, np.uint64)
            for word in words[start:end]:
                whole = whole * factor + word
            sets.append(mix(whole))
        else:
            sets.append(words[:0])
    return np.concatenate(sets), np.cumsum([0, *map(len, sets)])


_SEEDS = np.random.RandomState(11).randint(0, 2**63, (2, CHUNKS * PLACES), dtype=np.int64).astype(np.uint64)


def signatures(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Packed signatures, one row of 8 64-bit integers per set; zeros for an empty set."""
    found = np.zeros((len(offsets) - 1, CHUNKS), np.uint64)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        for place in range(CHUNKS * PLACES):
            hashed = (sets ^ _SEEDS[0, place]) * (_SEEDS[1, place] | np.uint64(1))
            least = mix(np.minimum.reduceat(hashed ^ (hashed >> np.uint64(32)), offsets[full])) >> np.uint64(48)
            found[full, place // PLACES] |= least << np.uint64(16 * (place % PLACES))
    return found


def signature_table(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, the size of its shingle set, two 64-bit sums over the set
    that tell different sets apart, and the signature."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for chunk in chunks(batch.column("text")):
                sets, offsets = shingle_sets(*chunk)
                size = len(offsets) - 1
                sums = []
                for salt in (1, 2):
                    running = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(sets + np.uint64(salt)), dtype=np.uint64)))
                    sums.append(running[offsets[1:]] - running[offsets[:-1]])
                columns = [np.diff(offsets).astype(np.int64), *sums, *signatures(sets, offsets).T]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, size), *(pa.array(np.ascontiguousarray(x).view(np.int64)) for x in columns)],
                    names=["doc_id", "n_shingles", "sum1", "sum2", *SIGNATURE])
                row += size

    schema = ", ".join(f"{name} bigint" for name in ("doc_id", "n_shingles", "sum1", "sum2", *SIGNATURE))
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(sign, schema)


def _differing(left: Column, right: Column) -> Column:
    """In how many of its 4 16-bit places one packed chunk differs from another."""
    bits = left.bitwiseXOR(right)
    for shift in (8, 4, 2, 1):
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
    return F.bit_count(bits.bitwiseAND(F.lit(0x0001000100010001)))


def _distance(a: str, b: str) -> Column:
    return reduce(Column.__add__, (_differing(F.col(f"{a}.{s}"), F.col(f"{b}.{s}")) for s in SIGNATURE))


def _signed(bits: int) -> Column:
    """64 bits as a signed integer."""
    return F.lit(bits - (1 << 64) if bits >= 1 << 63 else bits)


def _buckets(classes: DataFrame) -> DataFrame:
    """``bucket``, ``doc`` and the bucket's size, for buckets of several documents."""
    entries = []
    for chunk, packed in enumerate(SIGNATURE):
        for place in range(PLACES):
            rest = ~(0xFFFF << (16 * place)) & 0xFFFFFFFFFFFFFFFF
            entries.append(F.xxhash64(F.lit(chunk * PLACES + place), F.col(packed).bitwiseAND(_signed(rest))))
    filed = classes.select(F.explode(F.array(*entries)).alias("bucket"), "doc")
    shared = filed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return filed.join(shared, "bucket")


def _confirm(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``-``b`` whose shingle sets have the similarity asked for."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            lefts, rights = chunks(batch.column("left")), batch.column("right")
            for chunk in lefts:
                left, at = shingle_sets(*chunk)
                size = len(at) - 1
                kept, own = [], row
                for other in chunks(rights.slice(row, size)):
                    right, to = shingle_sets(*other)
                    for k in range(len(to) - 1):
                        x, y = left[at[own - row]:at[own - row + 1]], right[to[k]:to[k + 1]]
                        common = len(np.intersect1d(x, y, assume_unique=True))
                        kept.append(100 * common >= percent * (len(x) + len(y) - common))
                        own += 1
                yield batch.select(["a", "b"]).slice(row, size).filter(pa.array(kept, pa.bool_()))
                row += size

    return (pairs.join(texts.select(F.col("doc").alias("a"), F.col("text").alias("left")), "a")
            .join(texts.select(F.col("doc").alias("b"), F.col("text").alias("right")), "b")
            .select("a", "b", "left", "right").mapInArrow(compare, "a bigint, b bigint"))


def _links_across(large: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links between the groups that share a bucket (``bucket``, ``doc``, ``group``, ``size``).

    The documents outside a bucket's main group are compared with all of the bucket on
    their full shingle sets, in tasks of at most about ``TOGETHER`` from either side. One
    link for each document and group is enough.
    """
    main = (large.groupBy("bucket", "group").count().groupBy("bucket")
            .agg(F.max_by("group", F.struct("count", "group")).alias("main"), (F.sum("count") - F.max("count")).alias("rest"))
            .where("rest > 0"))
    split = large.join(main, "bucket").select(
        "bucket", "doc", "group", (F.col("group") != F.col("main")).alias("outside"),
        F.ceil(F.col("rest") / TOGETHER).alias("lefts"), F.ceil(F.col("size") / TOGETHER).alias("rights"))

    def dealt(rows: DataFrame, own: str, count: str, other: str, others: str) -> DataFrame:
        return rows.select("bucket", "doc", "group", F.pmod(F.xxhash64("doc"), count).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(others) - 1)).alias(other), F.lit(own == "i").alias("left"))

    def compare(table: pa.Table) -> pa.Table:
        doc, group, left = (table[name].to_numpy() for name in ("doc", "group", "left"))
        found = [shingle_sets(*chunk) for chunk in chunks(table["text"].combine_chunks())]
        sizes = np.concatenate([np.diff(offsets) for _, offsets in found])
        owner = np.repeat(np.arange(len(doc)), sizes)
        _, shingle, seen = np.unique(np.concatenate([sets for sets, _ in found]), return_inverse=True, return_counts=True)
        often = seen[shingle] > 1
        owner, shingle = owner[often], np.cumsum(seen > 1)[shingle[often]] - 1
        order = np.argsort(shingle, kind="stable")
        owner, shingle = owner[order], shingle[order]
        x, y = np.flatnonzero(left), np.flatnonzero(~left)
        common = np.zeros((len(x), len(y)), np.float32)
        for start in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, 4096):
            low, high = np.searchsorted(shingle, (start, start + 4096))
            held = np.zeros((len(doc), 4096), np.float32)
            held[owner[low:high], shingle[low:high] - start] = 1
            common += held[x] @ held[y].T
        linked = (100 * common >= percent * (sizes[x][:, None] + sizes[y] - common)) & (group[x][:, None] != group[y])
        a, b = np.nonzero(linked)
        _, one = np.unique(np.stack((x[a], group[y[b]])), axis=1, return_index=True)
        return pa.table({"a": doc[x[a[one]]], "b": doc[y[b[one]]]})

    rows = dealt(split.where("outside"), "i", "lefts", "j", "rights").unionByName(dealt(split, "j", "rights", "i", "lefts"))
    return rows.join(texts, "doc").groupBy("bucket", "i", "j").applyInArrow(compare, "a bigint, b bigint")


def _labelled(rows: DataFrame, groups: DataFrame, node: str, name: str) -> DataFrame:
    """``rows`` with the group of the document in column ``node`` (itself if it has none)."""
    found = groups.select(F.col("node").alias(node), F.col("component").alias(name))
    return rows.join(found, node, "left").withColumn(name, F.coalesce(name, node))


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups that more links make of ``groups``."""
    return keep(connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links)), "groups")


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents (``doc_id``, ``text``) linked by a shingle similarity of ``percent``.

    One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    doc_id reachable over links) and ``kept`` (whether that is its own). A document
    without words, or a null text, has no shingles and stands alone. Rows that share a
    doc_id count as one document in the links; a row without doc_id links with nothing,
    has no component and is kept.
    """
    signed = keep(signature_table(docs), "signatures")
    usable = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    content = ["n_shingles", "sum1", "sum2"]
    first = usable.groupBy(*content).agg(F.min("doc_id").alias("doc"), *(F.min(s).alias(s) for s in SIGNATURE))
    classes = keep(first.select("doc", *content, *SIGNATURE), "classes")
    buckets = keep(_buckets(classes), "buckets")

    # Pairs within small buckets, and within random blocks of the others.
    signature = F.struct(*SIGNATURE).alias("signature")
    count = F.when(F.col("size") <= BLOCK, 1).otherwise(F.ceil(F.col("size") / SMALL_BLOCK))
    blocks = buckets.withColumn("block", F.pmod(F.xxhash64("doc", "bucket"), count))
    filed = blocks.join(classes.select("doc", signature), "doc").select("bucket", "block", "doc", "signature")
    pairs = (filed.alias("x").join(filed.alias("y"), ["bucket", "block"]).where("x.doc < y.doc")
             .select(F.col("x.doc").alias("a"), F.col("y.doc").alias("b"),
                     _distance("x.signature", "y.signature").alias("distance"))
             .where(F.col("distance") <= FARTHEST).distinct())
    pairs = keep(pairs, "pairs")

    wanted = pairs.select(F.col("a").alias("doc")).union(pairs.select("b"))
    wanted = wanted.union(buckets.where(F.col("size") > BLOCK).select("doc")).distinct()
    texts = keep(docs.select(F.col("doc_id").cast("bigint").alias("doc"), "text").join(wanted, "doc", "left_semi")
                 .dropDuplicates(["doc"]), "texts")

    # Each document's nearest partner first: that joins most groups.
    nearest = (pairs.union(pairs.select("b", "a", "distance")).groupBy("a")
               .agg(F.min_by("b", F.struct("distance", F.xxhash64(F.least("a", "b"), F.greatest("a", "b")))).alias("b"))
               .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    groups = keep(connected_components(_confirm(nearest, texts, percent)), "groups")

    # Then every pair that is still apart.
    apart = _labelled(_labelled(pairs.select("a", "b"), groups, "a", "group_a"), groups, "b", "group_b")
    groups = _joined(groups, _confirm(apart.where("group_a <> group_b").select("a", "b"), texts, percent))

    # At last, in large buckets, what lies outside the main group against the whole bucket.
    large = _labelled(buckets.where(F.col("size") > BLOCK).select("bucket", "doc", "size"), groups, "doc", "group")
    groups = _joined(groups, _links_across(keep(large, "large"), texts, percent))

    members = _labelled(classes.select("doc", *content), groups, "doc", "component_id").drop("doc")
    return (signed.select("doc_id", *content).join(members, content, "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, in their own columns.

    Of rows that share a doc_id one stays; rows without doc_id all stay.
    """
    doubles = near_duplicate_groups(docs.select("doc_id", "text")).where("NOT kept").select("doc_id")
    rows = docs.join(doubles, "doc_id", "left_anti").select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    nameless = F.when(F.col("row.doc_id").isNull(), F.monotonically_increasing_id())
    return (rows.select("row", F.col("row.doc_id").alias("id"), nameless.alias("nameless"))
            .dropDuplicates(["id", "nameless"]).select("row.*"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents; see ``near_duplicate_groups``."""
    return near_duplicate_groups(read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text"))
