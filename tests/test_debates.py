"""Opinion leaders, keyword suggestions and model tuning against plain Python."""

import math
import re
import tempfile
from collections import Counter, defaultdict

import pytest

from humeur.operators.influence import account_influence
from humeur.operators.subjects import Subject
from humeur.operators.suggestions import suggest_words
from humeur.plans import models, subjects
from humeur.sources.registry import read_registry
from tests import oracle
from tests.helpers import lexicon, rows
from tests.test_feed_archive import _expected_resolution


def solve(accounts, mentions):
    """Influence by repeating its definition."""
    out = Counter(source for source, _ in mentions)
    r = dict.fromkeys(accounts, 1 / len(accounts))
    for _ in range(300):
        idle = sum(value for account, value in r.items() if not out[account])
        new = dict.fromkeys(accounts, (0.15 + 0.85 * idle) / len(accounts))
        for source, target in mentions:
            new[target] += 0.85 * r[source] / out[source]
        r = new
    return r


@pytest.mark.parametrize("folder", ["odd"])
def test_opinion_leaders(spark, request, folder):
    tables = request.getfixturevalue(folder)
    tracked = [(row["subject_id"], row["keywords"]) for row in rows(tables, "tracked_subjects")]
    accounts, mentions = defaultdict(set), defaultdict(set)
    for post in rows(tables, "tweets"):
        author = (post["user"] or {}).get("id")
        named = {mention["id"] for mention in post["userMentionEntities"] or [] if mention} - {None}
        for subject_id, keywords in tracked:
            if oracle.subject_match(post["text"], keywords):
                accounts[subject_id] |= named | ({author} - {None})
                mentions[subject_id] |= {(author, target) for target in named if author not in (None, target)}
    found = subjects.opinion_leaders(spark, tables).collect()
    assert len(found) == sum(map(len, accounts.values()))
    influence = {subject_id: solve(accounts[subject_id], mentions[subject_id]) for subject_id in accounts}
    by = Counter((subject_id, target) for subject_id, pairs in mentions.items() for _, target in pairs)
    for row in found:
        assert row["mentioned_by"] == by[row["subject_id"], row["user_id"]]
        assert row["influence"] == pytest.approx(influence[row["subject_id"]][row["user_id"]], rel=1e-3)


def test_circles_and_chains_of_mentions(spark):
    # made-up accounts: a circle that all others feed, and a long chain into it
    pairs = [(k, k + 1) for k in range(1, 30)] + [(30, 31), (31, 32), (32, 30), (40, 30), (40, 31)]
    ids = sorted({k for pair in pairs for k in pair} | {99})
    accounts = spark.createDataFrame([(7, k) for k in ids], "subject_id bigint, user_id bigint")
    mentions = spark.createDataFrame([(7, *pair) for pair in pairs], "subject_id bigint, source bigint, target bigint")
    expected = solve(ids, pairs)
    for row in account_influence(accounts, mentions).collect():
        assert row["influence"] == pytest.approx(expected[row["user_id"]], rel=1e-3)
    assert account_influence(accounts.limit(0), mentions.limit(0)).count() == 0


def expected_suggestions(texts, tracked, most=20):
    posts = [(text, set(oracle.match_tokens(re.sub(r"(?i)https?://\S*", " ", text)))) for text in texts]
    holding = Counter(word for _, words in posts for word in words)
    expected = {}
    for subject_id, keywords in tracked:
        if not keywords:
            continue
        matching = [words for text, words in posts if oracle.subject_match(text, keywords)]
        scores = []
        for word, a in Counter(word for words in matching for word in words).items():
            n, m, h = len(posts), len(matching), holding[word]
            if a / m > h / n and not oracle.subject_match(word, keywords):
                cells = [(a, h * m), (h - a, h * (n - m)), (m - a, (n - h) * m), (n - h - m + a, (n - h) * (n - m))]
                scores.append((-2 * sum(o * math.log(o * n / e) for o, e in cells if o), word, a))
        for score, word, a in sorted(scores)[:most]:
            expected[subject_id, word] = (a, pytest.approx(-score, rel=1e-9))
    return expected


def test_suggested_keywords(spark, small):
    texts = [cells[3] for cells in _expected_resolution(small).values() if cells[3] is not None]
    tracked = [(row["subject_id"], row["keywords"]) for row in rows(small, "tracked_subjects")]
    found = {(row["subject_id"], row["word"]): (row["posts"], row["score"]) for row in subjects.suggest_keywords(spark, small).collect()}
    expected = expected_suggestions(texts, tracked, most=10**9)
    assert {key: value for key, value in expected.items() if key in found} == found
    for subject_id, _ in tracked:  # rounding may settle ties at the last place
        mine = sorted(-score for (subject, _), (_, score) in found.items() if subject == subject_id)
        theirs = sorted(-score.expected for (subject, _), (_, score) in expected.items() if subject == subject_id)[:20]
        assert mine == pytest.approx(theirs)


def test_suggestions_without_posts(spark):
    texts = spark.createDataFrame([], "text string")
    assert suggest_words(texts, [Subject(1, "x", ("x",), True)]).count() == 0


def test_tuned_model(spark, small):
    lex = lexicon(small)
    examples = []
    for post_id, cells in _expected_resolution(small).items():
        if cells[3] is not None:
            words = oracle.tokens(oracle.clean(cells[3], lex)[0])
            examples.append((post_id % 5, oracle.label(oracle.score(cells[3], lex)), words))
    registry = tempfile.mkdtemp(prefix="registry-")
    buckets, smoothings = (20, 50), (0.5, 1.0)
    found = models.tune_sentiment_model(spark, small, registry, buckets, smoothings).collect()
    expected = {}
    for number in buckets:
        counted = [(fold, label, oracle.bucket_counts(words, number)) for fold, label, words in examples]
        for smoothing in smoothings:
            correct = 0
            for fold in range(5):
                seen, n = defaultdict(Counter), Counter()
                for other, label, counts in counted:
                    if other != fold:
                        n[label] += 1
                        seen[label].update(counts)
                labels = sorted(n)
                pi = [math.log((n[c] + smoothing) / (sum(n.values()) + smoothing * len(labels))) for c in labels]
                theta = [[math.log((seen[c][b] + smoothing) / (sum(seen[c].values()) + smoothing * number)) for b in range(number)]
                         for c in labels]
                correct += sum(oracle.nb_predict(counts, labels, pi, theta) == label for other, label, counts in counted if other == fold)
            expected[number, smoothing] = correct
    assert {(row["num_features"], row["smoothing"]): row["correct"] for row in found} == expected
    winner = max(found, key=lambda row: (row["f1"], -row["num_features"], row["smoothing"]))
    assert [row for row in found if row["best"]] == [winner] and all(row["examples"] == len(examples) for row in found)
    saved = read_registry(spark, registry).collect()
    assert [(row["num_features"], row["smoothing"]) for row in saved] == [(winner["num_features"], winner["smoothing"])]


def test_tuning_without_examples(spark, small, monkeypatch):
    examples = spark.createDataFrame([], "id bigint, label double, tokens array<string>")
    monkeypatch.setattr(models, "archive_examples", lambda *_: examples)
    found = models.tune_sentiment_model(spark, small, buckets=(10, 20)).collect()
    assert {(row["examples"], row["correct"], row["f1"]) for row in found} == {(0, 0, 0.0)}
    assert [(row["num_features"], row["smoothing"]) for row in found if row["best"]] == [(10, 1.0)]
