"""Byte-pair encoding with a deterministic automaton compiled from a tokenizer's merges.

The automaton starts with one state that every byte leads back to. Each merge of tokens a
and b adds a gadget to it: wherever a could be followed by b, an arc for the merged token
leads straight to where the two led, and a now leads to a copy of its state that lacks the
arc b. After the last merge, the paths are exactly the token sequences that merging makes.

To read bytes, token arcs are spelled out. A state of the byte automaton then stands for
all tokens that may be under way; its transitions are entered in its table when they are
first taken. The tokens of every start of a word are unique, so each byte completes
exactly one of the tokens under way. Decoding writes the labels of the arcs.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from bisect import bisect_right
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from humeur.llm.tables import read_corpus_table

PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
"""Where byte-level tokenizers split a text before merging."""

REMEMBERED_PIECES = 300_000
REMEMBERED_CHARACTERS = 32
TABLED_STATES = 250_000
"""Pieces and byte states kept in a task's memory; the tables are begun anew beyond that."""


def byte_letters() -> dict[str, int]:
    """The letters that byte-level tokenizer files write for bytes.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, for the
    characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + k): byte for k, byte in enumerate(others)}


class MergeAutomaton:
    """States are numbers; state 0 allows every token that has been made so far.

    All states that one token has led to form a family: each is a copy of the one before
    that lacks one more arc.
    """

    def __init__(self, alphabet: list[int], merges: list[tuple[int, int, int]], size: int):
        """``merges`` are (left, right, merged token) in order, over ``size`` token ids."""
        self.after = [0] * size
        """The state that each token leads to."""
        self._born, self._family = [-1], [-1]
        self._origin: dict[int, int] = {}
        self._copies: dict[int, list[int]] = {}
        self._lost: dict[int, int] = {}
        self._made, self._first = [-1] * size, [-1] * size
        self._arcs: dict[int, bool] = {}
        self.tokens = list(alphabet)
        for step, (left, right, merged) in enumerate(merges):
            if not self.has_arc(self.after[left], right):
                continue  # earlier merges always part the two, so this one never happens
            self.tokens.append(merged)
            self._made[merged], self._first[merged] = step, left
            self.after[merged] = self.after[right]
            self._origin.setdefault(left, self.after[left])
            self._copies.setdefault(left, []).append(len(self._born))
            self._lost[left * size + right] = step
            self.after[left] = len(self._born)
            self._born.append(step)
            self._family.append(left)
        self._arcs.clear()

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow in ``state``.

        A state has the arcs of the one it was copied from but for those that its family
        has lost; an arc made later is there if the merged token's left part was.
        """
        size, born, made = len(self.after), self._born, self._made
        key = state * size + token
        known = self._arcs.get(key)
        if known is None:
            known = True
            while state or made[token] >= 0:
                if born[state] <= made[token]:
                    token = self._first[token]
                    continue
                family = self._family[state]
                if self._lost.get(family * size + token, born[state] + 1) <= born[state]:
                    known = False
                    break
                copies = self._copies[family]
                earlier = bisect_right(copies, made[token], key=born.__getitem__)
                state = copies[earlier - 1] if earlier else self._origin[family]
            if len(self._arcs) >= REMEMBERED_PIECES:
                self._arcs.clear()
            self._arcs[key] = known
        return known


class _ByteState(dict):
    """Byte -> next state. ``token`` is the one that the last byte completed, ``length`` its
    bytes. ``found`` holds it and, for each token under way, its letters so far (a node of
    the spelling tree) and the state where it began."""

    __slots__ = ("coder", "found", "token", "length")

    def __missing__(self, byte: int) -> _ByteState:
        following = self[byte] = self.coder.follow(self, byte)
        return following


class _Pieces(dict):
    """Piece -> its token ids, worked out on first use."""

    def __init__(self, encode):
        super().__init__()
        self._encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", self._encode(piece.encode("utf-8"))).tobytes()
        if len(piece) <= REMEMBERED_CHARACTERS:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class AutomatonCoder:
    """Encodes and decodes texts as the tokenizer file (byte-level BPE, as JSON) says."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model, added = parsed["model"], parsed["added_tokens"]
        if model["type"] != "BPE" or parsed["normalizer"] or parsed["pre_tokenizer"]["type"] != "ByteLevel" \
                or parsed["pre_tokenizer"]["add_prefix_space"] or model.get("ignore_merges") \
                or any(token["lstrip"] or token["rstrip"] or token["single_word"] for token in added):
            raise ValueError("only plain byte-level BPE files are supported")
        vocabulary = model["vocab"]
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        self._labels = _labels(definition)
        self._automaton = MergeAutomaton(
            [vocabulary[letter] for letter in byte_letters()],
            [(vocabulary[left], vocabulary[right], vocabulary[left + right]) for left, right in pairs],
            max(vocabulary.values()) + 1)
        self._spell_out()
        self._pieces = _Pieces(self.encode_piece)
        self._split = regex.compile(PIECES).findall
        self._whole = {token["content"]: np.array([token["id"]], np.int32).tobytes() for token in added}
        longest_first = sorted(self._whole, key=len, reverse=True)
        self._added = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if added else None
        self._library_split = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str

    def _spell_out(self) -> None:
        """A tree of the tokens' bytes: (node, byte) -> node, and the token ending there."""
        self._next: dict[int, int] = {}
        self._ends = [-1]
        for token in self._automaton.tokens:
            node = 0
            for byte in self._labels[token]:
                key = node << 8 | byte
                node = self._next.setdefault(key, len(self._ends))
                if node == len(self._ends):
                    self._ends.append(-1)
            self._ends[node] = token
        self._inner = {key >> 8 for key in self._next}
        self._begin_tables()

    def _begin_tables(self) -> None:
        self._states: dict[tuple[int, ...], _ByteState] = {}
        self._start = self._state((-1, 0, 0))

    def _state(self, found: tuple[int, ...]) -> _ByteState:
        state = self._states.get(found)
        if state is None:
            state = self._states[found] = _ByteState()
            state.coder, state.found, state.token = self, found, found[0]
            state.length = len(self._labels[found[0]]) if found[0] >= 0 else 0
        return state

    def follow(self, state: _ByteState, byte: int) -> _ByteState:
        """Spell every token under way one byte further."""
        under_way = iter(state.found)
        next(under_way)
        going_on, completed = [], -1
        for node, origin in zip(under_way, under_way, strict=False):
            node = self._next.get(node << 8 | byte, 0)
            if node:
                token = self._ends[node]
                if token >= 0 and self._automaton.has_arc(origin, token):
                    completed = token
                if node in self._inner:
                    going_on += (node, origin)
        return self._state((completed, *going_on, 0, self._automaton.after[completed]))

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece: run the table, then read the completed tokens backwards."""
        if len(self._states) > TABLED_STATES:
            self._begin_tables()
        state, passed = self._start, []
        for byte in piece:
            state = state[byte]
            passed.append(state)
        ids, at = [], len(piece)
        while at:
            state = passed[at - 1]
            ids.append(state.token)
            at -= state.length
        return ids[::-1]

    def pieces(self, text: str) -> list[str]:
        """Split a text; the tokenizers library does it where a letter or number is newer
        than this Python's Unicode tables, as the libraries' tables differ there."""
        high, recent = recent_characters()
        if high.search(text) and recent.search(text):
            return [text[start:end] for _, (start, end) in self._library_split(text)]
        return self._split(text)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; an added token's content counts as that token."""
        return np.frombuffer(self.encoded(text), np.int32)

    def encoded(self, text: str) -> bytes:
        """The same ids as 32-bit integers in a row."""
        found = self._pieces.__getitem__
        if self._added is None or not self._added.search(text):
            return b"".join(map(found, self.pieces(text)))
        return b"".join(self._whole[part] if k % 2 else b"".join(map(found, self.pieces(part)))
                        for k, part in enumerate(self._added.split(text)))


def labels_of(parsed: dict) -> list[bytes]:
    """The bytes that each token id of a tokenizer file stands for."""
    letters, added = byte_letters(), parsed["added_tokens"]
    texts = {token: bytes(map(letters.__getitem__, text)) for text, token in parsed["model"]["vocab"].items()}
    texts |= {token["id"]: token["content"].encode("utf-8") for token in added}
    return [texts.get(token, b"") for token in range(max(texts) + 1)]


def decode_ids(labels: list[bytes], ids: list[int]) -> str:
    """The labels of the ids; unknown ids have none, and broken UTF-8 becomes U+FFFD."""
    if ids and not 0 <= min(ids) <= max(ids) < len(labels):
        ids = [token for token in ids if 0 <= token < len(labels)]
    return b"".join(map(labels.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def recent_characters() -> tuple[re.Pattern, re.Pattern]:
    """Letters and numbers that this Python's Unicode tables don't know yet, after a
    quicker pattern that finds any character from the first of them on."""
    letter_or_number = regex.compile(r"[\p{L}\p{N}]").match
    recent = [code for code in range(0x110000) if unicodedata.category(chr(code)) == "Cn" and letter_or_number(chr(code))]
    runs = [[code for _, code in run] for _, run in groupby(enumerate(recent), lambda pair: pair[1] - pair[0])]
    if not runs:
        return re.compile("(?!)"), re.compile("(?!)")
    return (re.compile(f"[{chr(recent[0])}-{chr(0x10FFFF)}]"),
            re.compile("[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs) + "]"))


@lru_cache(maxsize=2)
def _coder(definition: str) -> AutomatonCoder:
    return AutomatonCoder(definition)


@lru_cache(maxsize=2)
def _labels(definition: str) -> list[bytes]:
    return labels_of(json.loads(definition))


def tokenizer_file(folder: str | None = None) -> str:
    """The 50k byte-level BPE file in a tokenizer folder (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def _id_lists(data: bytearray, ends: list[int]) -> pa.Array:
    ids = pa.Array.from_buffers(pa.int32(), len(data) // 4, [None, pa.py_buffer(data)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)


def encode(spark: SparkSession, definition: str, text: Column) -> Column:
    """Token ids of a text column, array<int>, by a tokenizer definition (its file's JSON).

    Null and empty texts have no tokens. Equal texts get equal ids, row by row.
    """
    shared = spark.sparkContext.broadcast(definition)

    def run(column: pa.Array) -> pa.Array:
        coder, data, ends = _coder(shared.value), bytearray(), [0]
        for value in column:
            data += coder.encoded(value.as_py() or "")
            ends.append(len(data) // 4)
        return _id_lists(data, ends)

    return F.arrow_udf(run, "array<int>").asNondeterministic()(text)


def decode(spark: SparkSession, definition: str, tokens: Column) -> Column:
    """The text that token ids stand for; a null array counts as empty."""
    shared = spark.sparkContext.broadcast(definition)

    def run(column: pa.Array) -> pa.Array:
        labels = _labels(shared.value)
        return pa.array([decode_ids(labels, value.values.to_pylist() if value.is_valid else []) for value in column], pa.string())

    return F.arrow_udf(run, "string").asNondeterministic()(tokens)


def round_trip(spark: SparkSession, definition: str, text: Column) -> Column:
    """A struct of ``tokens``, as ``encode`` gives them, and ``decoded``, as ``decode`` reads
    them back, without the ids leaving the task in between."""
    shared = spark.sparkContext.broadcast(definition)

    def run(column: pa.Array) -> pa.Array:
        coder, labels = _coder(shared.value), _labels(shared.value)
        data, ends, texts = bytearray(), [0], []
        for value in column:
            ids = coder.encoded(value.as_py() or "")
            data += ids
            ends.append(len(data) // 4)
            texts.append(decode_ids(labels, np.frombuffer(ids, np.int32).tolist()))
        return pa.StructArray.from_arrays([_id_lists(data, ends), pa.array(texts, pa.string())], names=["tokens", "decoded"])

    return F.arrow_udf(run, "tokens array<int>, decoded string").asNondeterministic()(text)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with the merge automaton, decode it, and give digests of both.

    Columns: doc_id; n_tokens; ids_sha256, over the decimal ids joined by commas;
    decoded_sha256, over the decoded text in UTF-8.
    """
    definition = read_definition(tokenizer_file())
    docs = read_corpus_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", round_trip(spark, definition, F.col("text")).alias("found")).select("doc_id", "found.*")
    return found.select(
        "doc_id", F.size("tokens").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("tokens").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
