"""Language, quality, toxicity and BPE on small invented texts (all made up for the tests)."""

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from humeur.llm import byte_bpe, language_id, site_quality, toxicity
from humeur.llm.tables import read_corpus_table

ODD_TEXTS = [None, "", " \t\n", "é", "word", "x" * 50_000, "a b " * 20_000, "don't 12 ٣ 漢字 😀\r\n\n  end ", "word"]


@pytest.fixture(scope="module")
def coder():
    return byte_bpe.ByteBPE(byte_bpe.read_ranks(byte_bpe.rank_file()))


def reference_encoding(coder):
    ranks = {token: rank for rank, token in enumerate(coder.tokens)}
    return tiktoken.Encoding("test", pat_str=byte_bpe.PIECES, mergeable_ranks=ranks, special_tokens={})


def test_tokens_equal_merging_by_rank(coder):
    reference, draw = reference_encoding(coder), random.Random(1)
    parts = ["ab", " ", "the", "é", "ing", "\n", "12", "ion", "'s", "漢", "😀", *"etaoinshrdlu"]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 60))) for _ in range(3_000)]
    for text in [*texts, *(t for t in ODD_TEXTS if t)]:
        ids = coder.encode(text)
        assert ids.tolist() == reference.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()


def test_round_trip_column(spark, coder):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id bigint, text string")
    rows = docs.select("doc_id", "text", byte_bpe.round_trip(spark, coder.tokens, F.col("text"), with_tokens=True).alias("found")).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        assert coder.decode(coder.encode(row.text or "")) == (row.text or "").encode()
        assert row.found.tokens == coder.encode(row.text or "").tolist() and row.found.n_tokens == len(row.found.tokens)


def test_language_held_out(spark, data_root):
    tables = f"{data_root}/sf0.01"
    langs = read_corpus_table(spark, tables, "documents").select("doc_id", "lang")
    found = language_id.predict_languages(spark, tables).join(langs, "doc_id").where("held_out").collect()
    assert sum(row.lang_pred == row.lang for row in found) >= 0.97 * len(found)
    assert all(0 <= row.score <= 1 for row in found)


def test_language_of_odd_texts(spark):
    docs = spark.createDataFrame([(k, text, "en" if k % 2 else None) for k, text in enumerate(ODD_TEXTS)],
                                 "doc_id bigint, text string, lang string").withColumn("lang_pred", F.lit("mine"))
    model = language_id.train_language_model(docs)
    found = docs.select("text", language_id.language_of(spark, model, F.col("text")).alias("found")).collect()
    assert {row.text for row in found if row.found.lang_pred == "und"} == {None, "", " \t\n"}
    assert language_id.drop_unknown_languages(spark, docs).columns == docs.columns
    assert language_id.drop_unknown_languages(spark, docs.limit(0)).count() == 0


def test_toxicity_held_out(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = read_corpus_table(spark, tables, "labels")
    found = toxicity.score_toxicity(spark, tables).join(labels, "doc_id").where("held_out").collect()
    hits = sum(row.predicted and row.toxic for row in found)
    assert hits >= 0.8 * sum(row.toxic for row in found)
    assert hits >= 0.95 * sum(row.predicted for row in found)


def test_toxicity_folds_disguises_and_spares_phrases(spark):
    lexicon = toxicity.Lexicon({" trash ": 5.0, " idio": 4.0}, ("trash can",), 1.0, -2.0)
    texts = ["such trash", "such tr4sh", "such trаsh", "an 1diot", "the trash can", "clean words", None, ""]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id bigint, text string")
    scores = [row[0] for row in docs.orderBy("doc_id").select(toxicity.toxicity(spark, lexicon, F.col("text"))).collect()]
    assert min(scores[:4]) > 0.5 > max(scores[4:])


def test_quality_separates_labels(spark, data_root):
    tables = f"{data_root}/sf0.01"
    found = site_quality.score_quality(spark, tables).join(read_corpus_table(spark, tables, "labels"), "doc_id").collect()
    assert sum(row.kept == bool(row.quality) for row in found) >= 0.97 * len(found)


def test_sparse_sites_shrink_toward_their_host(spark):
    rows = [("a", "x", 4.0)] * 200 + [("a", "y", -4.0)] * 2 + [("b", "x", -4.0)] * 200 + [(None, None, 4.0)]
    rates = {(r.host, r.path): r for r in site_quality.site_rates(spark.createDataFrame(rows, "host string, path string, evidence double"), 0.0).collect()}
    assert rates["b", "x"].path_rate < 0.1 < rates["a", "y"].path_rate < rates["a", "x"].path_rate
    assert (None, None) in rates


def test_quality_of_empty_and_odd_tables(spark):
    docs = spark.createDataFrame([(k, text, None, None, 1) for k, text in enumerate(ODD_TEXTS)],
                                 "doc_id bigint, text string, lang string, source string, score int")
    labels = spark.createDataFrame([(3, 1), (4, 0), (None, 1)], "doc_id bigint, quality int")
    assert site_quality.drop_poor_documents(spark, docs, labels).columns == docs.columns
    assert site_quality.drop_poor_documents(spark, docs.limit(0), labels.limit(0)).count() == 0


def test_tokenizer_folder_is_a_parameter():
    assert byte_bpe.rank_file("/some/folder") == os.path.join("/some/folder", "byte_bpe_50k.tiktoken")
