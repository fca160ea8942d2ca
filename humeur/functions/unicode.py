"""Unicode helpers that Spark SQL lacks: ASCII folding after NFD, and NFC composition.

Spark has no normalisation function. ASCII folding only needs, for each non-ASCII code
point, the ASCII residue of its canonical decomposition, so it is a generated ``translate``
table followed by deleting what is left above U+007F: fully JVM-side.

NFC needs real composition. Text that contains none of the code points that NFC can
change is already in NFC, so only those rows are composed: by ICU inside the JVM (Spark
ships it for collations), or, where it cannot be loaded, by a vectorised pandas UDF that
receives a null for every other row.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

_SURROGATES = range(0xD800, 0xE000)


def _code_points():
    for cp in range(0x80, 0x110000):
        if cp not in _SURROGATES:
            yield cp


@lru_cache(maxsize=1)
def ascii_fold_table() -> tuple[str, str]:
    """``(source, target)`` for ``translate``: every non-ASCII code point whose canonical
    decomposition (NFD) contains exactly one ASCII character maps to that character."""
    src: list[str] = []
    dst: list[str] = []
    for cp in _code_points():
        ch = chr(cp)
        if not unicodedata.decomposition(ch) and not 0xAC00 <= cp <= 0xD7A3:
            continue
        kept = [c for c in unicodedata.normalize("NFD", ch) if ord(c) < 0x80]
        if len(kept) > 1:
            raise ValueError(f"U+{cp:04X} decomposes to several ASCII characters")
        if kept:
            src.append(ch)
            dst.append(kept[0])
    return "".join(src), "".join(dst)


def _as_class(code_points: set[int]) -> str:
    ranges: list[tuple[int, int]] = []
    for cp in sorted(code_points):
        if ranges and cp == ranges[-1][1] + 1:
            ranges[-1] = (ranges[-1][0], cp)
        else:
            ranges.append((cp, cp))
    parts = [f"\\x{{{a:X}}}" if a == b else f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in ranges]
    return "[" + "".join(parts) + "]"


@lru_cache(maxsize=1)
def nfc_sensitive_class() -> str:
    """A Java regex class covering the code points whose presence can make NFC change a
    text: combining characters, characters NFC replaces, and second members of canonical
    composition pairs (including Hangul vowel and trailing jamo).

    Marks are tested with the fast ``\\p{M}`` category; the few other code points are
    listed as ranges, which keeps the class short enough to test at scan speed.
    """
    cps: set[int] = set(range(0x1161, 0x1176)) | set(range(0x11A8, 0x11C3))
    for cp in _code_points():
        ch = chr(cp)
        if unicodedata.combining(ch) or unicodedata.normalize("NFC", ch) != ch:
            cps.add(cp)
        dec = unicodedata.decomposition(ch)
        if dec and not dec.startswith("<"):
            parts = dec.split()
            if len(parts) == 2:
                cps.add(int(parts[1], 16))
    others = {cp for cp in cps if not unicodedata.category(chr(cp)).startswith("M")}
    if min(cps) < 0x300:
        raise ValueError("an NFC-sensitive code point lies below U+0300")
    # Every such code point is at or above U+0300: a one-range look-ahead lets almost every
    # character of Latin text fail before the longer class is tried.
    return "(?=[^\\x00-\\x{2FF}])[\\p{M}" + _as_class(others)[1:]


def fold_to_ascii(text: Column) -> Column:
    """NFD, then delete every code point above U+007F. Case is kept."""
    src, dst = ascii_fold_table()
    return F.regexp_replace(F.translate(text, src, dst), r"[^\x00-\x7F]", "")


@pandas_udf(StringType())
def _nfc_udf(texts: pd.Series) -> pd.Series:
    return texts.map(lambda s: s if s is None else unicodedata.normalize("NFC", s))


# ICU (shipped with Spark for collations) composes to NFC inside the JVM; it is reached
# through the SQL ``reflect`` function. When it cannot be loaded, a pandas UDF does it.
_ICU_COMPOSE = "reflect('com.ibm.icu.text.Normalizer', 'compose', {}, false)"
_ICU_STATE: dict[str, bool] = {}


def jvm_nfc_available() -> bool:
    """Whether ICU composition can run in the JVM (checked once per process)."""
    if "ok" not in _ICU_STATE:
        # Streaming callbacks may run without an active session in their thread.
        spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
        try:
            got = spark.range(1).select(F.expr(_ICU_COMPOSE.format("'e\u0301'"))).first()[0]
            _ICU_STATE["ok"] = got == "\u00e9"
        except Exception:
            _ICU_STATE["ok"] = False
    return _ICU_STATE["ok"]


def _icu_nfc(text: Column) -> Column:
    return F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False))


def to_nfc(text: Column, jvm: bool | None = None) -> Column:
    """Unicode NFC of ``text``; rows already in NFC are returned as they are.

    Only rows holding a code point NFC can change are composed: in the JVM with ICU when
    available (``jvm`` forces a path), otherwise in an Arrow-batched pandas UDF that
    receives a null for every other row.
    """
    needs = text.rlike(nfc_sensitive_class())
    if jvm if jvm is not None else jvm_nfc_available():
        return F.when(needs, _icu_nfc(text)).otherwise(text)
    return F.coalesce(_nfc_udf(F.when(needs, text)), text)


@pandas_udf(ArrayType(StringType()))
def _nfc_array_udf(arrays: pd.Series) -> pd.Series:
    def norm(values):
        if values is None:
            return None
        return [v if v is None else unicodedata.normalize("NFC", v) for v in values]
    return arrays.map(norm)


def to_nfc_array(values: Column, jvm: bool | None = None) -> Column:
    """NFC of every string of an ``array<string>``; strings already in NFC are kept."""
    cls = nfc_sensitive_class()
    if jvm if jvm is not None else jvm_nfc_available():
        return F.transform(values, lambda s: F.when(s.rlike(cls), _icu_nfc(s)).otherwise(s))
    needs = F.exists(values, lambda s: s.rlike(cls))
    return F.coalesce(_nfc_array_udf(F.when(needs, values)), values)
