"""The post record, as the feed delivers it and as ``tweets`` stores it."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, FloatType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, B, D = StringType(), LongType(), BooleanType(), DoubleType()

USER = _struct(("id", L), ("name", S), ("createdAt", S), ("location", S), ("utcOffset", S),
               ("followersCount", L), ("friendsCount", L), ("lang", S), ("isContributorsEnabled", B),
               ("isFollowRequestSent", B), ("isProtected", B), ("isVerified", B), ("isGeoEnabled", B),
               ("screenName", S))
POINT = _struct(("latitude", D), ("longitude", D))
PLACE = _struct(("name", S), ("countryCode", S), ("id", S), ("country", S), ("placeType", S), ("url", S),
                ("fullName", S), ("boundingBoxType", S), ("boundingBoxCoordinates", ArrayType(ArrayType(POINT))))

POST = _struct(
    ("id", L), ("createdAt", S), ("source", S), ("retweetCount", L), ("text", S), ("lang", S),
    ("user", USER),
    ("hashtagEntities", ArrayType(_struct(("text", S)))),
    ("urlEntities", ArrayType(_struct(("url", S), ("display_url", S)))),
    ("mediaEntities", ArrayType(_struct(("url", S), ("mediaURL", S)))),
    ("userMentionEntities", ArrayType(_struct(("id", L), ("name", S), ("name_screen", S)))),
    ("place", PLACE),
    ("inReplyToStatusId", L), ("inReplyToUserId", L),
    ("isFavorited", B), ("isPossiblySensitive", B), ("isTruncated", B))

POST_FIELDS = tuple(f.name for f in POST.fields)

FEED = _struct(("offset", L), ("received_at", TimestampType()), ("value", S))

ARCHIVE_CELLS = ("createdAt", "source", "lang", "text", "retweetCount", "user_id", "user_name",
                 "user_createdAt", "hashtags", "urls", "media", "userMention", "boundingBoxType",
                 "boundingBoxCoordinates")

_T, _I, _F = TimestampType(), IntegerType(), FloatType()

# The project's tables. Reading with a declared schema skips inference from file footers
# and fails loudly when a table's types drift.
TABLE_SCHEMAS = {
    "tweets": StructType(list(POST.fields) + [StructField("received_at", _T, True)]),
    "tweet_feed": FEED,
    "tweet_archive": _struct(("id", L), ("batch_id", L), ("written_at", _T), *[(c, S) for c in ARCHIVE_CELLS]),
    "lexicon": _struct(("kind", S), ("ord", _I), ("word", S), ("pos", _F), ("neg", _F), ("neutre", _F),
                       ("total", D), ("value", _F)),
    "model_store": _struct(("model_path", S), ("task", S), ("saved_at", _T), ("num_features", _I), ("smoothing", D),
                           ("labels", ArrayType(D)), ("pi", ArrayType(D)), ("theta", ArrayType(ArrayType(D)))),
    "tracked_subjects": _struct(("subject_id", L), ("subject", S), ("keywords", ArrayType(S)), ("started_at", _T),
                                ("active", B)),
}
