"""Loading test tables without Spark, for the oracles."""

from __future__ import annotations

import pyarrow.parquet as pq


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def lexicon(folder: str) -> dict:
    lex = sorted(rows(folder, "lexicon"), key=lambda r: (r["kind"], r["ord"]))

    def words(kind):
        return [r["word"] for r in lex if r["kind"] == kind]

    return {"emojis": words("emojis"), "smileys": words("smileys"),
            "stopwords": words("stopwords_fr"), "prefixes": words("prefixs"),
            "emojis_weights": [(r["word"], r["pos"], r["neg"]) for r in lex if r["kind"] == "emojis"],
            "smileys_weights": [(r["word"], r["pos"], r["neg"]) for r in lex if r["kind"] == "smileys"]}


def by_position(df_rows, key=lambda r: r["id"]):
    """Rows sorted for comparison as multisets."""
    return sorted(df_rows, key=lambda r: repr(r))
