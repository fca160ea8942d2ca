"""Archive cells, places, JSON round trip and delivery statistics."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F
from humeur.plans import posts as Q
from humeur.sources.schema import POST
from tests import oracle
from tests.helpers import rows


def _fill(v):
    return "NAN" if v is None or v == "" else v


def _join(items, field):
    if not items:
        return "NAN"
    return ";".join("" if (e is None or e.get(field) is None) else e[field] for e in items)


def expected_cells(r):
    user, place = r["user"] or {}, r["place"] or {}
    return (r["id"], _fill(r["createdAt"]), _fill(r["source"]), _fill(r["lang"]), _fill(r["text"]),
            str(r["retweetCount"] if r["retweetCount"] is not None else 0),
            str(user.get("id") if user.get("id") is not None else 0),
            _fill(user.get("name")), _fill(user.get("createdAt")),
            _join(r["hashtagEntities"], "text"), _join(r["urlEntities"], "url"),
            _join(r["mediaEntities"], "mediaURL"), _join(r["userMentionEntities"], "name"),
            _fill(place.get("boundingBoxType")), oracle.bounding_box(place.get("boundingBoxCoordinates")))


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_flatten_posts(spark, request, folder):
    d = request.getfixturevalue(folder)
    expected = Counter(expected_cells(r) for r in rows(d, "tweets"))
    got = Counter(tuple(r) for r in Q.flatten_posts(spark, d).collect())
    assert got == expected


def test_serialize_round_trip(spark, odd):
    out = Q.serialize_posts(spark, odd)
    back = out.select("id", F.from_json("value", POST).alias("p"))
    original = spark.read.parquet(f"{odd}/tweets.parquet").select("id", F.struct(*[f.name for f in POST.fields]).alias("p"))
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0
    for r in out.limit(50).collect():
        assert json.loads(r["value"])["id"] == r["id"]


def test_filter_has_text(spark, odd):
    expected = Counter((r["id"], r["text"]) for r in rows(odd, "tweets") if r["text"] is not None and r["text"] >= " ")
    assert Counter(tuple(r) for r in Q.filter_has_text(spark, odd).collect()) == expected


def test_dedupe_posts_sums_to_rows(spark, odd):
    df = Q.dedupe_posts(spark, odd)
    assert df.agg(F.sum("deliveries")).first()[0] == len(rows(odd, "tweets"))
    assert df.count() == df.select("id").distinct().count()


def test_late_deliveries(spark, small):
    from datetime import datetime, timezone
    expected = Counter()
    for r in rows(small, "tweets"):
        c = r["createdAt"]
        t = None
        for fmt in ("%b %d, %Y %I:%M:%S %p", "%Y-%m-%dT%H:%M:%SZ"):
            try:
                t = datetime.strptime(c, fmt).replace(tzinfo=timezone.utc) if c else None
                break
            except ValueError:
                continue
        if t is None:
            continue
        lag = (r["received_at"] - t).total_seconds()
        if lag > 3600:
            expected[(r["id"], int(lag // 1))] += 1
    got = Counter((r["id"], r["lag_seconds"]) for r in Q.late_deliveries(spark, small).collect())
    assert got == expected
