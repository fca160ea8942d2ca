"""Documented edge cases on small rows built here."""

from random import Random

import pytest
from pyspark.sql import functions as F

from humeur.functions import text as T
from humeur.functions.lexicon import FEW_TERMS, Lexicon, Term, find_terms
from humeur.operators.cleaning import annotate_text
from humeur.operators.scoring import with_scores

LEXICON_ROWS = [
    # kind, ord, word, pos, neg  (a made-up lexicon for these cases)
    ("emojis", 0, "😀", 0.75, 0.125), ("emojis", 1, "😢", 0.125, 0.625), ("emojis", 2, "🌙", 0.1875, 0.09375),
    ("emojis", 3, "🔧", 0.125, 0.125), ("emojis", 4, "📎", 0.0625, 0.0625), ("emojis", 5, "🧭", 0.25, 0.05),
    ("smileys", 0, ":)", 0.75, 0.25), ("smileys", 1, ":-)", 0.75, 0.25), ("smileys", 2, "O:-)", 0.75, 0.25),
    ("smileys", 3, "xD", 0.75, 0.25), ("smileys", 4, ":(", 0.25, 0.75),
] + [("stopwords_fr", i, w, None, None) for i, w in enumerate(["le", "la", "de", "un", "est", "pas", "très"])] \
  + [("prefixs", i, w, None, None) for i, w in enumerate(["c'", "d'", "j'", "l'", "m'", "s'", "t'"])]

# Made-up post texts for the test.
CASES = [
    ("Le café est très bon 😀", "cafe tres bon", 0.875, 2.0),
    ("Quel retard :(", "quel retard", 1.0, 2.0),
    ("Aucun symbole ici", "aucun symbole ici", 0.0, 0.0),
    ("😢😢😢 perdu", "perdu", 0.75, 2.0),
    ("nuit 🌙", "nuit", 0.28125, 1.0),
    ("outil 🔧", "outil", 0.25, 1.0),
    ("note 📎", "note", 0.125, 0.0),
    ("cap 🧭", "cap", 0.30000001192092896, 2.0),
    ("ange O:-)", "ange o", 2.0, 2.0),
    ("@Ana_9 voir https://t.co/Ab12 #Match2024", "username voir url #match", 0.0, 0.0),
    ("lien https://t.co/aaxDbb", "lien url bb", 1.0, 2.0),
    ("l'équipe et l’arbitre", "equipe et larbitre", 0.0, 0.0),
    ("cœur a@b.fr http://t.co/z", "cur ausername fr http t co z", 0.0, 0.0),
    ("l'j'ai", "l ai", 0.0, 0.0),
    ("", "", 0.0, 0.0),
    ("Café décu", "cafe decu", 0.0, 0.0),
]


@pytest.fixture(scope="module")
def lex(spark):
    df = spark.createDataFrame(LEXICON_ROWS, "kind string, ord int, word string, pos float, neg float")
    return Lexicon.load(df)


def test_cleaning_examples(spark, lex):
    texts = [(i, t) for i, (t, *_) in enumerate(CASES)] + [(99, None)]
    df = spark.createDataFrame(texts, "id long, text string")
    got = {r["id"]: r for r in with_scores(df, lex).withColumn("tokens", T.tokenize_clean(F.col("clean"))).collect()}
    for i, (_, words, score, label) in enumerate(CASES):
        assert " ".join(got[i]["tokens"]) == words, CASES[i]
        assert got[i]["score"] == pytest.approx(score, abs=0, rel=0), CASES[i]
        assert got[i]["label"] == label, CASES[i]
    assert got[99]["clean"] is None and got[99]["score"] is None and got[99]["label"] is None


def test_removal_is_sequential_and_keeps_spaces(spark, lex):
    # made-up post texts for the test
    df = spark.createDataFrame([(1, "ange O:-) :-)"), (2, "le pas  la")], "id long, text string")
    out = {r["id"]: r for r in annotate_text(df, lex).collect()}
    assert out[1]["after_smileys"] == "ange O   "
    assert [h["word"] for h in out[1]["smiley_hits"]] == [":-)", "O:-)"]
    removed = spark.createDataFrame([("le pas  la lettre",)], "t string").select(
        T.remove_words(F.col("t"), ["le", "pas", "la"]).alias("o")).first()["o"]
    assert removed == " " * 7 + "lettre"


def test_prefix_order_matters(spark):
    df = spark.createDataFrame([("l'j'ai",), ("qu'il c'est",)], "t string")
    out = [r["o"] for r in df.select(T.remove_words(F.col("t"), ["j'", "l'", "qu'", "c'"]).alias("o")).collect()]
    assert out == ["l' ai", " il  est"]
    both = df.select(T.remove_words(F.col("t"), ["l'", "j'"]).alias("o")).first()["o"]
    assert both == "  ai"


def test_text_filter_compares_strings(spark):
    from humeur.functions.text import has_text
    df = spark.createDataFrame([(1, ""), (2, " "), (3, "\tx"), (4, "\nx"), (5, "  a"), (6, None), (7, "a")],
                               "id long, text string")
    kept = sorted(r["id"] for r in df.where(has_text(F.col("text"))).collect())
    assert kept == [2, 5, 7]


def test_filter_on_derived_column_plans_quickly(spark, lex):
    import time
    # made-up post texts for the test
    df = spark.createDataFrame([(1, "Quel retard :( @x https://t.co/a l'ami"), (2, "rien")], "id long, text string")
    start = time.time()
    out = with_scores(df, lex).withColumn("tokens", T.tokenize_clean(F.col("clean")))
    kept = out.where((F.col("label") == 2.0) & (F.size("tokens") > 1)).select("id").collect()
    assert [r["id"] for r in kept] == [1]
    assert time.time() - start < 60


def test_nfc_paths_agree(spark, odd):
    import unicodedata

    from humeur.functions.unicode import to_nfc, to_nfc_array
    texts = spark.read.parquet(f"{odd}/tweets.parquet").select("text")
    rows = texts.select("text", to_nfc(F.col("text"), jvm=True).alias("a"), to_nfc(F.col("text"), jvm=False).alias("b"),
                        to_nfc_array(F.array("text"), jvm=True).alias("c"),
                        to_nfc_array(F.array("text"), jvm=False).alias("d")).collect()
    for r in rows:
        want = None if r["text"] is None else unicodedata.normalize("NFC", r["text"])
        assert r["a"] == r["b"] == want
        assert r["c"] == r["d"] == [want]


def test_large_lexicon_finds_what_a_plain_search_finds(spark):
    # made-up terms and texts: terms of one to three characters that begin alike
    letters = [chr(0x1F600 + k) for k in range(12)] + [":", ")", "\\", "'", "é"]
    random = Random(4)
    words = ["".join(random.choices(letters, k=random.randint(1, 3))) for _ in range(3 * FEW_TERMS)] + [""]
    terms = [Term("emojis", k, word, 0.5, 0.25) for k, word in enumerate(words)]
    texts = [None, "", " "] + ["".join(random.choices([*letters, " ", "a"], k=random.randint(1, 40))) for _ in range(80)]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("text", find_terms("text", terms).alias("hits"))
    for text, hits in df.collect():
        if text is None:
            assert hits is None
        else:
            assert [hit["ord"] for hit in hits] == [k for k, word in enumerate(words) if word and word in text]
