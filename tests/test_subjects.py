"""Keyword matching and subject analytics against a plain-Python statement."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from humeur.functions.keywords import text_tokens
from humeur.operators.subjects import Subject, load_subjects, tag_subjects
from humeur.plans import subjects as Q
from tests import oracle
from tests.helpers import lexicon, rows


def _subjects(folder):
    return [(s["subject_id"], s["keywords"] or []) for s in rows(folder, "tracked_subjects")]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_filter_keywords(spark, request, folder):
    d = request.getfixturevalue(folder)
    expected = Counter()
    for r in rows(d, "tweets"):
        for sid, kws in _subjects(d):
            if oracle.subject_match(r["text"], [k for k in kws if k is not None]):
                expected[(sid, r["id"])] += 1
    got = Counter((r["subject_id"], r["id"]) for r in Q.filter_keywords(spark, d).collect())
    assert got == expected


def test_keyword_rules(spark):
    subjects = [Subject(1, "a", ("vélo",), True), Subject(2, "b", ("piste cyclable",), True),
                Subject(3, "c", ("#brivane2026",), True), Subject(4, "all", (), True)]
    # made-up post texts for the test
    texts = [(1, "Le VÉLO est là"), (2, "#vélo"), (3, "@Vélo!"), (4, "vélos"), (5, "cyclable piste"),
             (6, "piste"), (7, "brivane2026"), (8, "#Brivane2026"), (9, None), (10, "velo")]
    df = spark.createDataFrame(texts, "id long, text string")
    got = sorted((r["subject_id"], r["id"]) for r in tag_subjects(df, subjects).collect())
    expected = sorted([(1, 1), (1, 2), (1, 3), (2, 5), (3, 8)] + [(4, i) for i, _ in texts])
    assert got == expected


def test_subject_label_counts(spark, small):
    lex = lexicon(small)
    posts = defaultdict(set)
    for r in rows(small, "tweets"):
        if r["text"] is None:
            continue
        lab = oracle.label(oracle.score(r["text"], lex))
        for sid, kws in _subjects(small):
            if oracle.subject_match(r["text"], kws):
                posts[(sid, lab)].add(r["id"])
    expected = {k: len(v) for k, v in posts.items()}
    got = {(r["subject_id"], r["label"]): r["posts"] for r in Q.subject_label_counts(spark, small).collect()}
    assert got == expected


def test_keyword_hits_lists_every_keyword(spark, small):
    got = {(r["subject_id"], r["keyword"]): r["posts"] for r in Q.keyword_hits(spark, small).collect()}
    texts = rows(small, "tweets")
    for sid, kws in _subjects(small):
        for k in kws:
            ids = {r["id"] for r in texts if r["text"] is not None and oracle.keyword_match(oracle.match_tokens(r["text"]), k)}
            assert got[(sid, k)] == len(ids)


def test_top_hashtags_and_approximations(spark, small):
    import unicodedata
    per = defaultdict(lambda: defaultdict(set))
    all_rows = Counter()
    users = defaultdict(set)
    for r in rows(small, "tweets"):
        tags = {unicodedata.normalize("NFC", h["text"]).lower() for h in (r["hashtagEntities"] or [])
                if h is not None and h["text"]}
        all_rows.update(tags)
        for sid, kws in _subjects(small):
            if oracle.subject_match(r["text"], kws):
                for t in tags:
                    per[sid][t].add(r["id"])
                if r["user"] and r["user"]["id"] is not None:
                    users[sid].add(r["user"]["id"])
    got = defaultdict(list)
    for r in Q.top_hashtags_by_subject(spark, small).collect():
        got[r["subject_id"]].append((r["rank"], r["hashtag"], r["posts"]))
    for sid, tags in per.items():
        ranked = sorted(((-len(ids), t) for t, ids in tags.items()))[:5]
        assert sorted(got[sid]) == [(i + 1, t, -n) for i, (n, t) in enumerate(ranked)]
    top = Q.approx_top_hashtags(spark, small).collect()
    assert {r["hashtag"]: r["rows"] for r in top} == {t: all_rows[t] for t in (r["hashtag"] for r in top)}
    threshold = sorted(all_rows.values(), reverse=True)[:20][-1]
    assert all(r["rows"] >= threshold for r in top)
    for r in Q.approx_distinct_users_by_subject(spark, small).collect():
        exact = len(users[r["subject_id"]])
        assert abs(r["users"] - exact) <= 0.05 * exact


def test_text_tokens_keep_marks(spark):
    df = spark.createDataFrame([("été #Été @x_1 a-b",)], "t string")
    assert df.select(text_tokens(F.col("t"))).first()[0] == ["été", "#été", "@x_1", "a", "b"]


def test_blank_and_null_keywords(spark):
    df = spark.createDataFrame([(1, "du pain"), (2, "du vin"), (3, None)], "id bigint, text string")
    table = spark.createDataFrame([(1, "pain", ["pain", None], True), (2, "blank", [" "], True), (3, "null", [None], True),
                                   (4, "all", None, True)],
                                  "subject_id bigint, subject string, keywords array<string>, active boolean")
    found = tag_subjects(df, load_subjects(table)).select("subject_id", "id").collect()
    assert sorted(map(tuple, found)) == [(1, 1), (2, 1), (2, 2), (4, 1), (4, 2), (4, 3)]


def test_thousands_of_keywords_match_like_few(spark):
    df = spark.createDataFrame([(1, "mot7 et mot6001"), (2, "rien")], "id bigint, text string")
    subjects = [Subject(k, f"s{k}", tuple(f"mot{n}" for n in range(k * 100, k * 100 + 100)), True) for k in range(61)]
    assert sorted(map(tuple, tag_subjects(df, subjects).select("subject_id", "id").collect())) == [(0, 1), (60, 1)]
