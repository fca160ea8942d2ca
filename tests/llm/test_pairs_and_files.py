"""Duplicates, search, mixing, URL filtering and WARC on small invented rows, against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from humeur.llm import components, exact_search, mixing, near_duplicates, url_filter, vector_duplicates, warc
from humeur.session import job_folder


def grouped(nodes, links):
    """Smallest member of each node's component."""
    parent = {node: node for node in nodes}

    def root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {node: root(node) for node in nodes}


def test_components(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 90), (90, 95), (7, 7), (200, 200)]
    found = components.connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    assert {r.node: r.component for r in found.collect()} == grouped({x for link in links for x in link}, links)


@pytest.mark.parametrize("copies,edits", [(120, 12), (12, 4)])
def test_near_duplicates_equal_brute_force(spark, copies, edits):
    draw = random.Random(5)
    texts = [None, "", "two words", "TWO words", "a b c d e"]
    for base in range(3):
        words = [f"w{base}-{k}" for k in range(150)]
        for _ in range(copies):
            own = list(words)
            for _ in range(draw.randint(0, edits)):
                own[draw.randrange(150)] = f"x{draw.randrange(10**6)}"
            texts.append(" ".join(own))
    sets = {}
    for k, text in enumerate(texts):
        words = (text or "").lower().split()
        sets[k] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in range(a) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = grouped(sets, links)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        k: (len(sets[k]), expected[k], expected[k] == k) for k in sets}


def test_dropping_near_duplicates_keeps_one_row(spark):
    rows = [(1, "a b c d e f", 1), (1, "a b c d e f", 1), (2, "a b c d e f", 2), (None, "z", 3), (None, "z", 4), (5, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component_id int")
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.component_id) for r in kept.collect()) == [(0, 3), (0, 4), (1, 1), (5, 5)]
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


def vectors(draw):
    centres = draw.standard_normal((20, 16))
    rows = [(int(k), [float(x) for x in (centres[k % 20] + 0.1 * draw.standard_normal(16)).astype(np.float32)]) for k in range(200)]
    return rows + [(200, rows[0][1]), (201, rows[0][1]), (202, None), (203, [0.0] * 16), (204, [float("nan")] * 16), (205, [None] * 16), (206, [])]


def test_vector_groups_equal_brute_force(spark):
    rows = vectors(np.random.default_rng(3))
    usable = {k: np.array(v) / np.linalg.norm(v) for k, v in rows if k < 202}
    links = [(a, b) for a in usable for b in usable if b < a and usable[a] @ usable[b] >= 0.95]
    expected = grouped([k for k, _ in rows], links)
    found = vector_duplicates.vector_groups(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()
    counts = {k: sum(k in link for link in links) for k, _ in rows}
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {k: (counts[k], expected[k]) for k, _ in rows}


def test_search_equals_brute_force(spark):
    rows = vectors(np.random.default_rng(4))
    usable = {k: np.floor(256 * np.array(v)).astype(int) for k, v in rows if v is not None and None not in v and not np.isnan(v).any()}
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = exact_search.search(frame.where("vec_id % 50 = 0"), frame).collect()
    expected = set()
    for q in (k for k in usable if k % 50 == 0):
        scores = sorted((-int(usable[q] @ v) if len(v) else 0, k) for k, v in usable.items() if k != q)[:5]
        expected |= {(q, rank, k, -score) for rank, (score, k) in enumerate(scores, 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert exact_search.search(frame.limit(0), frame.limit(0)).count() == 0


def test_mix_meets_targets(spark):
    draw = random.Random(2)
    rows = [(k, " ".join(["w"] * draw.randint(0, 60)), draw.choice(["a", "a", "a", "b", "c", None])) for k in range(500)] + [(500, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    report = mixing.mix_report(docs).collect()
    assert len(report) == len(rows)
    source = {k: s for k, _, s in rows}
    for name in ("a", "b", "c", None):
        own = [r for r in report if source[r.doc_id] == name]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    assert all(r.taken <= 2 * r.size for r in report)
    assert abs(sum(r.taken for r in report) - 1.5 * sum(r.size for r in report)) <= 4
    mixed = mixing.mix_documents(docs, shards=5)
    words = {}
    for row in mixed.collect():
        words[row.doc_id] = words.get(row.doc_id, 0) + len(row.text.split())
    assert words == {r.doc_id: r.taken for r in report if r.taken} and mixed.columns == docs.columns
    assert mixing.mix_report(docs.limit(0)).count() == 0


def test_mix_report_counts_the_words_of_the_mix(spark, monkeypatch):
    docs = spark.createDataFrame([(k, "a b c", "s") for k in range(20)] + [(20, "d e", "s")] * 2, "doc_id bigint, text string, source string")
    assert [r.taken % 2 for r in mixing.mix_report(docs).where("doc_id = 20").collect()] == [0, 0]
    deal, dealt = mixing.deal_documents, []

    def deal_without_one(*args):
        dealt.append(deal(*args).where("doc_id <> 3"))
        return dealt[0]

    monkeypatch.setattr(mixing, "deal_documents", deal_without_one)
    taken = {r.doc_id: r.taken for r in mixing.mix_report(docs).collect()}
    assert taken.pop(3) == 0 and all(taken.values()) and len(dealt) == 1


def test_mix_holds_whole_documents(spark):
    rows = [(k, f"  first {k}\n\n" + "more\twords " * (k % 37), "abc"[k % 3]) for k in range(300)] + [(300, "one \n long " * 500, "d")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mixing.mix_documents(docs, shards=5).collect()
    assert {tuple(row) for row in mixed} <= set(rows) and len(mixed) > 300


def test_mix_of_many_sources(spark):
    rows = [(k, "w " * (1 + k % 50), f"site-{k}") for k in range(2_500)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    report = mixing.mix_report(docs).collect()
    assert len(report) == 2_500 and all(abs(r.taken - r.target) <= r.size / 2 + 1 for r in report)
    assert sum(r.target for r in report) == pytest.approx(1.5 * sum(r.size for r in report))
    held = [r["count"] for r in mixing.mix_documents(docs, shards=8).groupBy(F.spark_partition_id()).count().collect()]
    assert len(held) == 8 and max(held) < 1.1 * min(held)


def test_blocks_are_dealt_exactly():
    dealt = mixing.deal_blocks(np.array([1000, 7, 0, 350]), 8)
    assert dealt.sum(axis=0).tolist() == [1000, 7, 0, 350]
    assert dealt.sum(axis=1).max() - dealt.sum(axis=1).min() <= 3


def test_url_rules_and_trust(spark):
    html = '<a href="http://bad.example.net/x">x</a>'
    rows = [(1, "http://A.Example.ORG/en/2", ""), (2, "https://example.org/es/1?x=://b", None), (3, "http://x.example.org/en/12#t", ""),
            (4, None, html), (5, "no address", ""), (6, "http://good.example.net/de/1", ""), (7, "http://friend.test/", html), (8, "http://bad.example.net/q", ""),
            (9, "http://bad.example.net/no/", "")]
    rules = (*url_filter.RULES, url_filter.Rule("bad.example.net", "/no/", False))
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict)
             for r in url_filter.judge_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string"), rules).collect()}
    assert found[1] == ("a.example.org", "/en/2", "org/", "allow")
    assert found[2] == ("example.org", "/es/1", "example.org/es/", "block")
    assert found[3] == ("x.example.org", "/en/12", "example.org/en/1", "block")
    assert found[4] == found[5] == ("", "", None, "allow")
    assert found[7][2:] == (None, "block") and found[8][2:] == (None, "block")


def test_trust_spreads_until_it_settles(spark):
    links = spark.createDataFrame([(f"h{k}", f"h{k + 1}", 1) for k in range(20)], "source string, target string, weight bigint")
    seeds = spark.createDataFrame([("h0", 1, 0)], "host string, trust bigint, distrust bigint")
    found = {r.host: r.trust for r in url_filter.spread_trust(links, seeds).collect()}
    assert found == pytest.approx({f"h{k}": 0.15 * 0.85 ** k for k in range(21)})


def test_deep_hosts_are_linked_to_their_domain(spark):
    pages = spark.createDataFrame([("a.b.c.d.e.f.example.org", "")], "host string, html string")
    found = {(r.source, r.target) for r in url_filter.host_links(pages).collect()}
    assert len(found) == 12 and {("f.example.org", "example.org"), ("example.org", "f.example.org")} <= found


def test_archives_round_trip(spark):
    page = "<p>é</p>" * 30
    rows = [(3, "http://a/\r\nx", page), (1, "http://b/", page), (2, None, page), (4, "http://c/", "short"), (5, "http://d/", "short"), (6, "http://e/", None), (1, "http://b/", page)]
    folder = job_folder(spark, "test-warc")
    index = warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), folder)
    found = warc.read_records(index, folder).collect()
    assert len(found) == len(rows)
    assert {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in found} == {
        1: ("response", None, 270), 2: ("revisit", 1, 270), 3: ("revisit", 1, 270),
        4: ("response", None, 5), 5: ("response", None, 5), 6: ("response", None, 0)}
    one = warc.read_records(index.where("page_id = 4"), folder).collect()
    assert [bytes(r.payload) for r in one] == [b"short"]
