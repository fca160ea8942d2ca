"""Plain-Python statements of the expected results, row by row, used as test oracles.

They follow the documented rules directly (no Spark), favouring clarity over speed.
"""

from __future__ import annotations

import json
import math
import re
import struct
import unicodedata

import numpy as np

WORD = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_")


def lower(s):
    return None if s is None else s.lower()


def mask_urls(s):
    return None if s is None else re.sub("https://t[^\n\r\u0085\u2028\u2029]co/[A-Za-z0-9_]*", "url", s)


def mask_mentions(s):
    return None if s is None else re.sub(r"@[A-Za-z0-9_]*", "username", s)


def fold_accents(s):
    if s is None:
        return None
    return "".join(ch for ch in unicodedata.normalize("NFD", s) if ord(ch) < 128)


def strip_special(s):
    if s is None:
        return None
    return "".join(ch if ("A" <= ch <= "Z" or "a" <= ch <= "z" or ch in " #") else " " for ch in s)


def replace_terms(s, terms):
    if s is None:
        return None
    for t in terms:
        if t:
            s = s.replace(t, " ")
    return s


def _boundary(text, i):
    """True when position i (between text[i-1] and text[i]) is a word boundary."""
    left = i > 0 and text[i - 1] in WORD
    right = i < len(text) and text[i] in WORD
    return left != right


def remove_whole(s, terms):
    """Replace each term in turn, left to right without overlap, where both of its ends
    are word boundaries."""
    if s is None:
        return None
    for t in terms:
        if not t:
            continue
        out, i = [], 0
        while i <= len(s):
            j = s.find(t, i)
            while j >= 0 and not (_boundary(s, j) and _boundary(s, j + len(t))):
                j = s.find(t, j + 1)
            if j < 0:
                out.append(s[i:])
                break
            out.append(s[i:j])
            out.append(" ")
            i = j + len(t)
        else:
            pass
        s = "".join(out)
    return s


def found(s, terms):
    if s is None:
        return None
    return [t for t in terms if t and t in s]


def clean(s, lex):
    """(clean, emojis, smileys) for text ``s``."""
    if s is None:
        return None, None, None
    emojis = found(s, lex["emojis"])
    s1 = replace_terms(s, lex["emojis"])
    smileys = found(s1, lex["smileys"])
    s2 = replace_terms(s1, lex["smileys"])
    t = fold_accents(mask_mentions(mask_urls(lower(s2))))
    t = remove_whole(t, lex["stopwords"])
    t = remove_whole(t, lex["prefixes"])
    return strip_special(t), emojis, smileys


def tokens(clean_text):
    return None if clean_text is None else [t for t in re.split(r"\s", clean_text) if t]


def score(s, lex, signed=False):
    if s is None:
        return None
    c, emojis, smileys = clean(s, lex)
    total = 0.0
    for kind, hits in (("emojis", emojis), ("smileys", smileys)):
        for word, pos, neg in lex[kind + "_weights"]:
            if word in hits:
                p, n = np.float32(pos or 0.0), np.float32(neg or 0.0)
                w = (p - n) if signed else (p + n)
                total += float(np.float32(w))
    return total


def label(sc):
    if sc is None:
        return None
    return 0.0 if sc < 0.25 else (2.0 if sc > 0.3 else 1.0)


def murmur3_bucket(token: str, n: int, seed: int = 42) -> int:
    data = token.encode("utf-8")
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h, length = seed, len(data)
    rounded = length & ~3
    for i in range(0, rounded, 4):
        k = struct.unpack_from("<I", data, i)[0]
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    k = 0
    tail = length & 3
    if tail >= 3:
        k ^= data[rounded + 2] << 16
    if tail >= 2:
        k ^= data[rounded + 1] << 8
    if tail >= 1:
        k ^= data[rounded]
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= length
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    signed = h - (1 << 32) if h >= (1 << 31) else h
    return signed % n


def bucket_counts(toks, n):
    counts = {}
    for t in toks:
        b = murmur3_bucket(t, n)
        counts[b] = counts.get(b, 0.0) + 1.0
    return dict(sorted(counts.items()))


def nb_predict(counts: dict, labels, pi, theta):
    best, best_score = None, None
    for c in range(len(labels)):
        s = sum(cnt * theta[c][b] for b, cnt in counts.items()) + pi[c]
        if best_score is None or s > best_score:
            best, best_score = c, s
    return labels[best]


def match_tokens(text):
    if text is None:
        return None
    return _token_runs(unicodedata.normalize("NFC", text).lower())


def _is_token_char(ch):
    cat = unicodedata.category(ch)
    return cat[0] in "LM" or cat == "Nd" or ch in "_#@"


def _token_runs(t):
    out, cur = set(), []
    for ch in t:
        if _is_token_char(ch):
            cur.append(ch)
        elif cur:
            out.add("".join(cur))
            cur = []
    if cur:
        out.add("".join(cur))
    return out


def keyword_match(toks, keyword):
    words = [w for w in unicodedata.normalize("NFC", keyword).lower().split(" ") if w]
    for w in words:
        ok = w in toks if w.startswith("#") else bool({w, "#" + w, "@" + w} & toks)
        if not ok:
            return False
    return True


def subject_match(text, keywords):
    if not keywords:
        return True
    toks = match_tokens(text)
    if toks is None:
        return False
    return any(keyword_match(toks, k) for k in keywords)


def java_double(x):
    """Java's Double.toString form, built from the shortest round-trip digits."""
    if x is None:
        return "null"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    mant, _, exp = repr(abs(x)).partition("e")
    ip, _, fp = mant.partition(".")
    all_digits = ip + fp
    lead = len(all_digits) - len(all_digits.lstrip("0"))
    e10 = len(ip) - 1 - lead + (int(exp) if exp else 0)
    digits = all_digits.lstrip("0").rstrip("0") or "0"
    if 1e-3 <= abs(x) < 1e7:
        if e10 >= 0:
            return f"{sign}{digits[:e10 + 1].ljust(e10 + 1, '0')}.{digits[e10 + 1:] or '0'}"
        return f"{sign}0.{'0' * (-e10 - 1)}{digits}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{e10}"


def bounding_box(rings):
    if rings is None:
        return "NAN"
    parts = []
    if len(rings) > 0 and rings[0]:
        p = rings[0][0]
        parts.append(_pt(p, 0))
    for ring in rings:
        for i, p in enumerate(ring or []):
            if i >= 1:
                parts.append(_pt(p, i))
    return ";".join(parts) if parts else "NAN"


def _pt(p, i):
    lat = None if p is None else p["latitude"]
    lon = None if p is None else p["longitude"]
    return f"Latitude_{i} :{java_double(lat)},Longitude_{i} :{java_double(lon)}"


def feed_reason(value):
    if value is None or value.strip(" \t\n\r\x0b\x0c") == "":
        return "empty"
    try:
        obj = json.loads(value)
    except ValueError:
        return "malformed"
    if not isinstance(obj, dict):
        return "not_object"
    i = obj.get("id")
    if isinstance(i, bool) or not isinstance(i, int) or not (-(1 << 63) <= i < (1 << 63)):
        return "missing_id"
    return None
