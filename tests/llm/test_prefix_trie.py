"""The conversation trie against grouping all prefixes (conversations made up for the tests)."""

import random

import pytest

from humeur.llm import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, path string, n_convs int"


def every_node(conversations):
    """All nodes by listing every conversation's beginnings."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = {}
    for node, ids in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [leaf for leaf in below if not any(other[:len(leaf)] == leaf and len(other) > len(leaf) for other in below)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other)
        parent = min(members[node[:-1]]) if node else None
        ends = sorted(conv_id for conv_id in ids if len(conversations[conv_id]) == len(node))
        rows[min(ids), len(node)] = (parent, len(ids), len(children), len(leaves), saved, ends)
    return rows


def found_nodes(trie):
    ends = {}
    for row in sorted(trie.ends.collect(), key=lambda row: row.ends):
        ends.setdefault((row.conv_id, row.depth), []).extend(row.ends)
    rows = trie.nodes.collect()
    found = {(row.conv_id, row.depth): (row.parent_conv_id, row.n_convs, row.n_children, row.n_leaves, row.saved_bytes,
                                        ends.get((row.conv_id, row.depth), [])) for row in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("ranges", [1, 7, 60])
def test_nodes_equal_brute_force(spark, ranges):
    draw = random.Random(ranges)
    conversations = {}
    for conv_id in range(150):
        turns = [(draw.choice(["user", "bot"]), draw.choice(["", "hi", "é"])) for _ in range(draw.randint(1, 5))]
        conversations[conv_id] = [("user", "same")] * 3 if conv_id % 3 == 0 else turns
    rows = [(conv_id, None if turn == 0 else turn, role, text or None, "own", 0)
            for conv_id, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(ranges))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        paths = prefix_trie.turn_paths(spark.createDataFrame(rows, SCHEMA))
        no_turns = spark.createDataFrame([(900, b""), (901, b"")], "conv_id bigint, path binary")
        conversations |= {900: [], 901: []}
        assert found_nodes(prefix_trie.build_trie(paths.unionByName(no_turns))) == every_node(conversations)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_order_of_turns_and_no_conversations(spark):
    rows = [(1, 2, "b", "x" * 100_000, "", 0), (1, None, None, None, "", 0), (1, 1, "a", "two", "", 0), (1, 1, "a", "two", "", 0),
            (None, 1, "a", "no conversation", "", 0), (2, None, "", "", "", 0)]
    conversations = spark.createDataFrame(rows, SCHEMA)
    found = found_nodes(prefix_trie.build_trie(prefix_trie.turn_paths(conversations)))
    assert found[1, 4] == (1, 1, 0, 1, 0, [1]) and found[1, 1] == (1, 2, 1, 1, 0, [2]) and len(found) == 5
    none = prefix_trie.build_trie(prefix_trie.turn_paths(conversations.limit(0)))
    assert none.nodes.count() == 0 and none.ends.count() == 0
