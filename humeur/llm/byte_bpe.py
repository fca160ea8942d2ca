"""Byte-level BPE encoding and decoding with a given list of merge ranks.

A text is cut into pieces by a pattern, and each piece is encoded on its own. Candidate
tokens come from an Aho-Corasick automaton over the vocabulary, whose bytes are mapped to
the characters of the same number (Latin-1). The encoder takes the longest match at each
position and steps back when two neighbours could not both survive the merges; that test
looks at one pair of tokens and is remembered. Every position is given up at most once, so
the time is linear in the piece, and the tokens are exactly those that merging by rank
yields.
"""

from __future__ import annotations

import base64
import hashlib
import os
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from humeur.llm.tables import read_corpus_table

PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""Split pattern that belongs to the rank files: contractions, then letters, numbers and
other signs with at most one space before them, then white space."""

REMEMBERED_PIECES = 300_000
"""Encoded pieces a task keeps for reuse; it starts afresh beyond that, to bound memory."""

REMEMBERED_BYTES = 64
"""Longer pieces hardly ever come again and are not kept."""


def read_ranks(path: str) -> list[bytes]:
    """Tokens by rank from a file with one ``<base64 token> <rank>`` per line."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    if sorted(ranked) != list(range(len(ranked))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [ranked[k] for k in range(len(ranked))]


ID = np.dtype("<u4")
"""Token ids as they are packed and hashed: little-endian unsigned 32-bit integers."""


class _Remembered(dict):
    """Packed token ids by piece; a missing piece is encoded, and kept if it is short."""

    def __init__(self, encode):
        super().__init__()
        self._encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self._encode(piece.encode("utf-8")), ID).tobytes()
        if len(piece) <= REMEMBERED_BYTES:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class ByteBPE:
    """Encoder and decoder for one vocabulary (``tokens[rank]`` are the bytes of a token)."""

    def __init__(self, tokens: list[bytes], pattern: str = PIECES):
        self.tokens = tokens
        self._ranks = {token: rank for rank, token in enumerate(tokens)}
        self._split = regex.compile(pattern).findall
        self._automaton = ahocorasick.Automaton()
        for rank, token in enumerate(tokens):
            self._automaton.add_word(token.decode("latin-1"), rank)
        self._automaton.make_automaton()
        self._parts: list[tuple[int, int]] = []
        self._merged: dict[tuple[int, int], int] = {}
        for rank, token in enumerate(tokens):
            parts = self._last_merge(rank, token)
            self._parts.append(parts)
            if parts[0] != rank:
                self._merged[parts] = rank
        self._shorter = [self._longest_prefix(token) for token in tokens]
        self._together: dict[tuple[int, int], bool] = {}
        self._pieces = _Remembered(self.encode_piece)

    def _last_merge(self, rank: int, token: bytes) -> tuple[int, int]:
        """The two tokens that merging joins last to build a token; itself for a byte."""
        ids = [self._ranks[token[k:k + 1]] for k in range(len(token))]
        while len(ids) > 2:
            merges = [(self._merged.get(pair, rank), k) for k, pair in enumerate(zip(ids, ids[1:], strict=False))]
            best, k = min(merges)
            if best == rank:  # the merges never build this token, so it stands for itself
                return rank, rank
            ids[k:k + 2] = [best]
        return (ids[0], ids[1]) if len(ids) == 2 else (rank, rank)

    def _longest_prefix(self, token: bytes) -> int:
        """The longest other token that a token starts with, or -1."""
        return next((self._ranks[token[:k]] for k in range(len(token) - 1, 0, -1) if token[:k] in self._ranks), -1)

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves ``left`` and ``right`` as neighbours.

        It would not if some merge across their border came before the merges that build
        the two. So undo these from the latest to the earliest, and look at each border
        pair that existed at that time.
        """
        pair = (left, right)
        known = self._together.get(pair)
        if known is None:
            until = len(self.tokens)  # merges from this rank on had not happened yet
            while True:
                if self._merged.get((left, right), until) < until:
                    known = False
                    break
                # On the right a merge of the same rank happens later, as merging goes from left to right.
                undo_left, undo_right = self._parts[left], self._parts[right]
                is_left, is_right = undo_left[0] != left, undo_right[0] != right
                if is_left and (left > right or not is_right):
                    until, left = left, undo_left[1]
                elif is_right:
                    until, right = right + 1, undo_right[0]
                else:
                    known = True
                    break
            if len(self._together) >= 4 * REMEMBERED_PIECES:
                self._together.clear()
            self._together[pair] = known
        return known

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        """Token ids of one piece."""
        whole = self._ranks.get(piece)
        if whole is not None:
            return (whole,)
        size, tokens = len(piece), self.tokens
        longest = [-1] * size
        for end, rank in self._automaton.iter(piece.decode("latin-1")):
            longest[end + 1 - len(tokens[rank])] = rank
        open_ = bytearray(b"\x01") * (size + 1)
        ids: list[int] = []
        at, token = 0, longest[0]
        while at < size:
            end = at + len(tokens[token])
            if open_[end] and (not ids or self._compatible(ids[-1], token)):
                ids.append(token)
                at = end
                token = longest[at] if at < size else -1
            elif self._shorter[token] >= 0:
                token = self._shorter[token]
            else:  # nothing fits here: give the position up and shorten the token before
                open_[at] = 0
                token = ids.pop()
                at -= len(tokens[token])
                # The same token would lead here again, as its end is closed now.
        return tuple(ids)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text."""
        return np.frombuffer(b"".join(map(self._pieces.__getitem__, self._split(text))), ID)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _coder(tokens: tuple[bytes, ...]) -> ByteBPE:
    return ByteBPE(list(tokens))


DIGESTS = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"


def round_trip(spark: SparkSession, tokens: list[bytes], text: Column, with_tokens: bool = False) -> Column:
    """Encode a text column, decode the ids again, and give digests of both.

    A struct: ``n_tokens``; ``ids_sha256``, over the ids as little-endian unsigned 32-bit
    integers; ``decoded_sha256``, over the decoded bytes; and on demand ``tokens``, the ids
    themselves. A null text counts as empty.
    """
    shared = spark.sparkContext.broadcast(tuple(tokens))

    def encode(column: pa.Array) -> pa.Array:
        coder = _coder(shared.value)
        counts, encodings, decodings, kept = [], [], [], [np.zeros(0, ID)]
        for text in column:
            ids = coder.encode(text.as_py() or "")
            counts.append(len(ids))
            encodings.append(hashlib.sha256(ids).hexdigest())
            decodings.append(hashlib.sha256(coder.decode(ids)).hexdigest())
            if with_tokens:
                kept.append(ids)
        columns = {"n_tokens": pa.array(counts, pa.int64()), "ids_sha256": pa.array(encodings, pa.string()),
                   "decoded_sha256": pa.array(decodings, pa.string())}
        if with_tokens:
            ends = np.cumsum([0, *counts]).astype(np.int32)
            columns["tokens"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(kept).astype(np.int32)))
        return pa.StructArray.from_arrays(list(columns.values()), names=list(columns))

    return F.arrow_udf(encode, DIGESTS + ", tokens array<int>" * with_tokens).asNondeterministic()(text)


def rank_file(folder: str | None = None) -> str:
    """The 50k byte-level rank file in a tokenizer folder (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode it again, and report digests of both.

    Columns: doc_id, n_tokens, ids_sha256, decoded_sha256 (see ``round_trip``).
    """
    docs = read_corpus_table(spark, tables_dir, "documents")
    return (docs.select("doc_id", round_trip(spark, read_ranks(rank_file()), F.col("text")).alias("found"))
            .select("doc_id", "found.*"))
