"""Composite queries (models over the archive or the feed, per subject and time) against
their plain-Python statement."""

import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from humeur.plans import models as M
from humeur.plans import subjects as Q
from humeur.plans import text as X
from tests import oracle
from tests.helpers import lexicon, rows
from tests.test_feed_archive import _expected_resolution

WS = re.compile(r"[ \t\n\x0b\x0c\r]")


def latest(folder, task):
    return sorted((r for r in rows(folder, "model_store") if r["task"] == task), key=lambda r: r["saved_at"])[-1]


def is_french(text, lang_model):
    counts = oracle.bucket_counts([t for t in WS.split(text) if t], lang_model["num_features"])
    return oracle.nb_predict(counts, lang_model["labels"], lang_model["pi"], lang_model["theta"]) == 1.0


def sentiment(text, lex, model):
    c, _, _ = oracle.clean(text, lex)
    counts = oracle.bucket_counts(oracle.tokens(c), model["num_features"])
    return oracle.nb_predict(counts, model["labels"], model["pi"], model["theta"])


def event_time(created):
    if not created:
        return None
    for fmt in ("%b %d, %Y %I:%M:%S %p", "%Y-%m-%dT%H:%M:%SZ"):
        try:
            return datetime.strptime(created, fmt)
        except ValueError:
            pass
    return None


def scoreable(text):
    return text is not None and text >= " "


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_score_archive_and_daily_share(spark, request, folder):
    small = request.getfixturevalue(folder)
    lex, lang, sent = lexicon(small), latest(small, "language"), latest(small, "sentiment")
    current = _expected_resolution(small)
    expected = {}
    for i, cells in current.items():
        t = cells[3]
        if scoreable(t) and is_french(t, lang):
            expected[i] = sentiment(t, lex, sent)
    got = {r["id"]: r["sentiment"] for r in M.score_archive(spark, small).collect()}
    assert got == expected
    subjects = [(s["subject_id"], s["keywords"]) for s in rows(small, "tracked_subjects")]
    counts = Counter()
    for i, s in expected.items():
        t, created = current[i][3], event_time(current[i][0])
        if created is None:
            continue
        for sid, kws in subjects:
            if oracle.subject_match(t, kws):
                counts[(sid, created.date(), s)] += 1
    totals = Counter()
    for (sid, day, _), n in counts.items():
        totals[(sid, day)] += n
    got_share = {(r["subject_id"], r["day"], r["sentiment"]): (r["posts"], r["share"])
                 for r in M.opinion_share_daily(spark, small).collect()}
    assert set(got_share) == set(counts)
    for k, n in counts.items():
        assert got_share[k][0] == n and got_share[k][1] == pytest.approx(n / totals[k[:2]])


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_score_all_models(spark, request, folder):
    small = request.getfixturevalue(folder)
    lex = lexicon(small)
    models = [r for r in rows(small, "model_store") if r["task"] == "sentiment"]
    expected = Counter()
    for i, cells in _expected_resolution(small).items():
        t = cells[3]
        if t is None:
            continue
        lab = oracle.label(oracle.score(t, lex))
        for m in models:
            expected[(m["model_path"], i, lab, sentiment(t, lex, m))] += 1
    got = Counter(tuple(r) for r in M.score_all_models(spark, small).collect())
    assert got == expected


def _feed_latest(folder):
    best = {}
    for r in rows(folder, "tweet_feed"):
        if oracle.feed_reason(r["value"]) is None:
            obj = json.loads(r["value"])
            if obj["id"] not in best or r["offset"] > best[obj["id"]][0]:
                best[obj["id"]] = (r["offset"], obj)
    return best


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_volume_tokens_and_quantiles(spark, request, folder):
    small = request.getfixturevalue(folder)
    lex = lexicon(small)
    subjects = [(s["subject_id"], s["keywords"]) for s in rows(small, "tracked_subjects")]
    posts, users = defaultdict(set), defaultdict(set)
    scores = defaultdict(list)
    token_counts = defaultdict(Counter)
    for r in rows(small, "tweets"):
        created = event_time(r["createdAt"])
        if r["text"] is not None:
            sc = oracle.score(r["text"], lex)
            c, _, _ = oracle.clean(r["text"], lex)
            token_counts[oracle.label(sc)].update(oracle.tokens(c))
        for sid, kws in subjects:
            if not oracle.subject_match(r["text"], kws):
                continue
            if r["text"] is not None:
                scores[sid].append(sc)
            if created is not None:
                key = (sid, created.replace(minute=0, second=0))
                posts[key].add(r["id"])
                if r["user"] and r["user"]["id"] is not None:
                    users[key].add(r["user"]["id"])
    got = {(r["subject_id"], r["hour_start"]): (r["posts"], r["users"])
           for r in Q.subject_volume_by_hour(spark, small).collect()}
    assert got == {k: (len(v), len(users[k])) for k, v in posts.items()}
    for r in Q.approx_score_quantiles(spark, small).collect():
        vals = sorted(scores[r["subject_id"]])
        n = len(vals)
        target = math.ceil(r["q"] * n)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r["score"]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
    got_tokens = defaultdict(list)
    for r in X.top_tokens_by_label(spark, small).collect():
        got_tokens[r["label"]].append((r["rank"], r["token"], r["occurrences"]))
    for lab, counter in token_counts.items():
        ranked = sorted(counter.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
        assert sorted(got_tokens[lab]) == [(i + 1, t, n) for i, (t, n) in enumerate(ranked)]


def test_net_opinion_daily_agrees_with_shares(spark, small):
    shares = {}
    for r in M.opinion_share_daily(spark, small).collect():
        shares.setdefault((r["subject_id"], r["day"]), {})[r["sentiment"]] = r["posts"]
    got = {(r["subject_id"], r["day"]): r for r in M.net_opinion_daily(spark, small).collect()}
    assert set(got) == set(shares)
    for k, per in shares.items():
        total = sum(per.values())
        assert got[k]["posts"] == total
        assert got[k]["net"] == pytest.approx((per.get(2.0, 0) - per.get(0.0, 0)) / total)


def test_opinion_shift(spark, odd):
    lex, lang, sent = lexicon(odd), latest(odd, "language"), latest(odd, "sentiment")
    tracked = [(row["subject_id"], row["keywords"]) for row in rows(odd, "tracked_subjects")]
    balance = defaultdict(int)
    for cells in _expected_resolution(odd).values():
        text, author, created = cells[3], cells[5], event_time(cells[0])
        if author in (None, "NAN", "0") or created is None or not scoreable(text) or not is_french(text, lang):
            continue
        monday = created.date() - timedelta(created.weekday())
        for subject_id, keywords in tracked:
            if oracle.subject_match(text, keywords):
                balance[subject_id, monday, author] += sentiment(text, lex, sent) - 1.0

    def opinion(value):
        return "none" if value is None else "positive" if value > 0 else "negative" if value < 0 else "neutral"

    expected = Counter((subject_id, monday, opinion(balance.get((subject_id, monday - timedelta(7), author))), opinion(value))
                       for (subject_id, monday, author), value in list(balance.items()))
    assert {tuple(row)[:4]: row["authors"] for row in M.opinion_shift(spark, odd).collect()} == expected
    assert len({moved[2:] for moved in expected}) > 4
