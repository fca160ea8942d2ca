"""The merge automaton against the tokenizers library (texts made up for the tests)."""

import json
import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from humeur.llm import merge_automaton as automaton
from humeur.llm.tables import read_corpus_table

ODD_TEXTS = [None, "", " \t\n", "é", "word", "x" * 50_000, "a b " * 20_000, "don't 12 ٣ 漢字 😀\r\n\n  end ", "word",
             "one<|endoftext|>two <|endoftext|>", "new letters Ᲊᲊ\U000323b0 here", "\x00\x1c\x85 "]


@pytest.fixture(scope="module")
def definition():
    return automaton.read_definition(automaton.tokenizer_file())


def test_ids_and_texts_equal_the_library(definition):
    library, coder, draw = Tokenizer.from_str(definition), automaton.AutomatonCoder(definition), random.Random(3)
    labels = automaton.labels_of(json.loads(definition))
    parts = ["ab", " ", "the", "é", "ing", "\n", "12", "ion", "'s", "漢", "😀", "aaaa", "<|endoftext|>", *"etaoinshrdluTHE"]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 60))) for _ in range(5_000)] + [t for t in ODD_TEXTS if t]
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        ids = coder.encode(text).tolist()
        assert ids == expected.ids
        assert automaton.decode_ids(labels, ids) == library.decode(ids, skip_special_tokens=False)
    broken = [draw.choices(range(50_300), k=5) for _ in range(2_000)]  # cut characters and unknown ids
    assert [automaton.decode_ids(labels, ids) for ids in broken] == library.decode_batch(broken, skip_special_tokens=False)


def test_merges_keep_their_order():
    # a=0, b=1; "aa" merges first, then "ab", then "aaab".
    made = automaton.MergeAutomaton([0, 1], [(0, 0, 2), (0, 1, 3), (2, 3, 4)], 5)
    follows = {(left, right) for left in range(5) for right in range(5) if made.has_arc(made.after[left], right)}
    assert (0, 0) not in follows and (0, 2) not in follows and (2, 0) in follows and (2, 2) in follows
    assert (0, 1) not in follows and (2, 3) not in follows and (2, 1) in follows and (1, 4) in follows


def test_small_tables_give_the_same_ids(definition, monkeypatch):
    texts = [f"some words numbered {k} and {k * k} again" for k in range(200)]
    coder = automaton.AutomatonCoder(definition)
    whole = [coder.encode(text).tolist() for text in texts]
    monkeypatch.setattr(automaton, "TABLED_STATES", 20)
    monkeypatch.setattr(automaton, "REMEMBERED_PIECES", 5)
    coder = automaton.AutomatonCoder(definition)
    assert [coder.encode(text).tolist() for text in texts] == whole


def test_documents(spark, data_root, definition):
    library = Tokenizer.from_str(definition)
    texts = {row.doc_id: row.text or "" for row in read_corpus_table(spark, f"{data_root}/odd", "documents").collect()}
    rows = automaton.encode_documents(spark, f"{data_root}/odd").collect()
    assert len(rows) == read_corpus_table(spark, f"{data_root}/odd", "documents").count()
    for row in rows:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.n_tokens == len(ids) and row.ids_sha256 == sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_columns_of_odd_and_no_texts(spark, definition):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "tokens bigint, text string")
    found = docs.select("text", automaton.encode(spark, definition, F.col("text")).alias("ids"))
    back = found.select("text", automaton.decode(spark, definition, F.col("ids")).alias("back"))
    assert all(row.back == (row.text or "") for row in back.collect())
    given = spark.createDataFrame([(None,), ([],), ([-1, 60_000],)], "ids array<int>")
    assert [row[0] for row in given.select(automaton.decode(spark, definition, F.col("ids"))).collect()] == ["", "", ""]
    assert back.limit(0).count() == 0 and found.where("text IS NULL").first().ids == []
