"""Feed validation and archive resolution."""

from collections import Counter

from humeur.plans import archive as A
from humeur.plans import feed as Q
from tests import oracle
from tests.helpers import rows


def test_reject_report(spark, odd):
    expected = Counter(oracle.feed_reason(r["value"]) for r in rows(odd, "tweet_feed"))
    expected.pop(None, None)
    got = {r["reason"]: r["lines"] for r in Q.reject_report(spark, odd).collect()}
    assert got == dict(expected)


def test_batch_counts(spark, odd):
    feed = rows(odd, "tweet_feed")
    got = Q.batch_counts(spark, odd).collect()
    assert sum(r["lines"] for r in got) == len(feed)
    assert sum(r["valid"] for r in got) == sum(1 for r in feed if oracle.feed_reason(r["value"]) is None)
    for r in got:
        assert r["window_start"].second % 10 == 0 and r["window_start"].microsecond == 0


def _expected_resolution(folder):
    cells = ["createdAt", "source", "lang", "text", "retweetCount", "user_id", "user_name", "user_createdAt",
             "hashtags", "urls", "media", "userMention", "boundingBoxType", "boundingBoxCoordinates"]
    best = {}

    def key(r):
        # nulls lowest, strings by code point
        return (r["batch_id"], r["written_at"]) + tuple((0, "") if r[c] is None else (1, r[c]) for c in cells)

    for r in rows(folder, "tweet_archive"):
        if r["id"] not in best or key(r) > key(best[r["id"]]):
            best[r["id"]] = r
    return {i: tuple(r[c] for c in cells) for i, r in best.items()}


def test_resolve_archive(spark, odd):
    expected = _expected_resolution(odd)
    got = {r["id"]: tuple(r)[1:] for r in A.resolve_archive(spark, odd).collect()}
    assert got == expected
    texts = {r["id"]: r["text"] for r in A.scan_archive_text(spark, odd).collect()}
    assert texts == {i: c[3] for i, c in expected.items() if c[3] is not None}


def test_preview_examples(spark, small):
    got = A.preview_examples(spark, small).collect()
    ids = sorted(i for i, c in _expected_resolution(small).items() if c[3] is not None)[:4]
    assert [r["id"] for r in got] == ids
