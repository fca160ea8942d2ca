"""Append members to a JSON object text without re-serialising it.

The published messages must keep every member of the original post, declared or not,
byte for byte. Rather than parsing and re-encoding, the new members are encoded with
``to_json`` (so strings are escaped) and spliced in before the closing brace.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"^\s+|\s+$"


def add_members(value: Column, members: dict[str, Column]) -> Column:
    """``value`` (a JSON object, surrounding white space allowed) with ``members`` added."""
    obj = F.regexp_replace(value, _EDGE_SPACE, "")
    extra = F.to_json(F.struct(*[c.alias(name) for name, c in members.items()]))
    head = F.substring(obj, F.lit(1), F.length(obj) - 1)
    tail = F.substring(extra, F.lit(2), F.length(extra) - 1)
    separator = F.when(head.rlike(r"^\{\s*$"), F.lit("")).otherwise(F.lit(","))
    return F.concat(head, separator, tail)
