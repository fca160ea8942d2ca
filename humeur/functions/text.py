"""Text cleaning functions over a string column.

The cleaning chain used by training and scoring is, in order: emoji removal, smiley
removal (see ``humeur.functions.lexicon``), ``lowercase``, ``mask_urls``,
``mask_mentions``, ``fold_accents``, ``remove_words`` with the stop words,
``remove_words`` with the elision prefixes, and ``strip_special``. Nothing trims or
collapses spaces: every removal leaves one space.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from humeur.functions.unicode import fold_to_ascii

WORD_CHARS = "A-Za-z0-9_"
_WORD_SET = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_")

# Short links: "https://t", any one character but a line break, "co/", then word characters.
SHORT_LINK_PATTERN = r"https://t.co/[A-Za-z0-9_]*"
# A handle: "@" and the word characters after it (a bare "@" included).
MENTION_PATTERN = r"@[A-Za-z0-9_]*"
# What strip_special keeps: ASCII letters, space and '#'.
SPECIAL_PATTERN = r"[^A-Za-z #]"
# White space for raw tokenisation: space, tab, line feed, vertical tab, form feed, CR.
WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]+"


def has_text(text: Column) -> Column:
    """Text worth scoring: not null and not below a single space as a string (so neither
    empty nor starting with a tab or line break; a lone space is kept)."""
    return text.isNotNull() & (text >= F.lit(" "))


def lowercase(text: Column) -> Column:
    return F.lower(text)


def mask_urls(text: Column, replacement: str = "url") -> Column:
    return F.regexp_replace(text, SHORT_LINK_PATTERN, replacement)


def mask_mentions(text: Column, replacement: str = "username") -> Column:
    return F.regexp_replace(text, MENTION_PATTERN, replacement)


def fold_accents(text: Column) -> Column:
    return fold_to_ascii(text)


def strip_special(text: Column) -> Column:
    return F.regexp_replace(text, SPECIAL_PATTERN, " ")


def fold_and_strip(text: Column) -> Column:
    return strip_special(fold_accents(text))


def _is_word(ch: str) -> bool:
    return ch in _WORD_SET


def _quote(term: str) -> str:
    return "".join("\\" + ch if ord(ch) < 0x80 and not ch.isalnum() else ch for ch in term)


def _bounded(term_regex: str, first: str, last: str) -> str:
    before = f"(?<![{WORD_CHARS}])" if _is_word(first) else f"(?<=[{WORD_CHARS}])"
    after = f"(?![{WORD_CHARS}])" if _is_word(last) else f"(?=[{WORD_CHARS}])"
    return before + term_regex + after


def trie_alternation(words: Sequence[str]) -> str:
    """One regex matching exactly the given plain words, factored by common prefix so that
    at any position at most one branch per character is tried."""
    trie: dict = {}
    for word in words:
        node = trie
        for ch in word:
            node = node.setdefault(ch, {})
        node[""] = {}

    def emit(node: dict) -> str:
        ends = "" in node
        branches = [ch + emit(child) for ch, child in sorted(node.items()) if ch]
        if not branches:
            return ""
        body = branches[0] if len(branches) == 1 and not ends else "(?:" + "|".join(branches) + ")"
        if len(branches) > 1 and not ends:
            return body
        return body + "?" if ends else body

    return "(?:" + emit(trie) + ")"


def whole_word_steps(terms: Sequence[str]) -> list[tuple[str | None, str]]:
    """The passes that replace each term, in order, only where it has a word boundary on
    both sides (exactly one neighbour an ASCII word character; text edges are non-word),
    as ``(guard, regex)``: ``guard`` is a substring every match contains, or None.

    A term made only of word characters can only match a whole run of word characters,
    and replacing such a run by a space changes no other run, so consecutive plain terms
    are merged into one alternation without changing the result. Other terms keep their
    own pass, in list order, guarded by the term itself. Empty terms match nothing.
    """
    steps: list[tuple[str | None, str]] = []
    plain: list[str] = []

    def flush():
        if plain:
            steps.append((None, _bounded(trie_alternation(plain), "a", "a")))
            plain.clear()

    for term in terms:
        if not term:
            continue
        if all(_is_word(ch) for ch in term):
            plain.append(term)
        else:
            flush()
            steps.append((term, _bounded(_quote(term), term[0], term[-1])))
    flush()
    return steps


def whole_word_patterns(terms: Sequence[str]) -> list[str]:
    return [pattern for _, pattern in whole_word_steps(terms)]


def guarded(text: Column, guard, step) -> Column:
    """``step(text)`` where ``guard(text)`` holds, else ``text``, reading ``text`` once.

    Written as a lambda over a one-element array so that the input expression appears
    once: chaining such steps keeps the expression tree linear even when the optimizer
    substitutes one projection into another (a plain CASE WHEN would reference the input
    three times and grow exponentially along the chain).
    """
    return F.element_at(F.transform(F.array(text), lambda t: F.when(guard(t), step(t)).otherwise(t)), 1)


def is_ascii(text: Column) -> Column:
    """True when every character is ASCII (byte length equals character length)."""
    return F.octet_length(text) == F.length(text)


def remove_words(text: Column, terms: Sequence[str]) -> Column:
    """Replace every whole-word occurrence of each term by one space, term after term."""
    for pattern in whole_word_patterns(terms):
        text = F.regexp_replace(text, pattern, " ")
    return text


def tokenize_clean(clean: Column) -> Column:
    """Split cleaned text at white space, dropping empty pieces."""
    return F.array_remove(F.split(clean, WHITESPACE_PATTERN), "")


def tokenize_raw(text: Column) -> Column:
    """Split raw text at white space, keeping case and punctuation."""
    return F.array_remove(F.split(text, WHITESPACE_PATTERN), "")
