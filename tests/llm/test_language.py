import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewscope.llm.language import (
    DIMENSIONS, TrigramVectors, keep_known_languages, language_of, learn_prototypes,
)

SYLLABLES = {"xa": "the and ing ou er".split(), "xb": "der ung sch ein öß".split(), "xc": "que ción ado ñe la".split()}


def made_text(draw, lang, words):
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def prototypes(spark):
    draw = random.Random(3)
    rows = [(lang, made_text(draw, lang, 40)) for lang in SYLLABLES for _ in range(30)]
    rows += [(None, "the the"), ("xa", None), ("xd", ""), ("xd", "123 !")]
    return learn_prototypes(spark.createDataFrame(rows, "lang string, text string").repartition(5))


def test_bundle_equals_binding_letter_by_letter():
    vectors = TrigramVectors(256)
    text = "  Ab--öa"
    codes = [0, 1, 2, 0, int(vectors.codes[ord("ö")]), 1, 0]
    plain = sum(
        vectors.places[0][a].astype(int) * vectors.places[1][b] * vectors.places[2][c]
        for a, b, c in zip(codes, codes[1:], codes[2:])
    )
    grams = vectors.trigrams(text)
    assert (vectors.bundle(*np.unique(grams, return_counts=True)) == plain).all()


def test_held_out_texts(spark, prototypes):
    assert list(prototypes) == ["xa", "xb", "xc"] and prototypes["xa"].shape == (DIMENSIONS,)
    draw = random.Random(4)
    rows = [(lang, made_text(draw, lang, 12)) for lang in SYLLABLES for _ in range(50)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    got = docs.withColumn("p", language_of(docs, docs["text"], prototypes)).collect()
    assert sum(r["lang"] == r["p"]["lang_pred"] for r in got) >= 148
    assert all(0 <= r["p"]["score"] <= 1 for r in got)


def test_odd_texts(spark, prototypes):
    texts = [None, "", "12 !? \n", "a", "theander " * 20_000, "theander " * 20_000, "東京 \U0010ffff"]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id int, text string, lang_pred string")
    got = {r["doc_id"]: r["p"] for r in docs.withColumn("p", language_of(docs, docs["text"], prototypes)).collect()}
    assert [got[i]["lang_pred"] for i in range(3)] == ["und"] * 3 and got[1]["score"] == 0
    assert got[4] == got[5] and got[4]["lang_pred"] == "xa"
    nothing = docs.withColumn("p", language_of(docs, docs["text"], {})).collect()
    assert {r["p"]["lang_pred"] for r in nothing} == {"und"}


def test_filter_keeps_columns_and_clean_documents(spark):
    draw = random.Random(5)
    rows = [(i, made_text(draw, lang, 30), lang, 1) for i, lang in enumerate([*SYLLABLES] * 10)]
    docs = spark.createDataFrame([*rows, (90, "77 --", "xa", 1), (91, None, None, 1)], "doc_id int, text string, lang string, score int")
    kept = keep_known_languages(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == list(range(30))
    assert keep_known_languages(docs.limit(0)).count() == 0
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert sorted(r["doc_id"] for r in keep_known_languages(unlabelled).collect()) == list(range(30))


def test_random_letters_are_no_language(spark):
    draw = random.Random(6)
    noise = lambda letters: " ".join("".join(draw.choices(letters, k=draw.randint(2, 9))) for _ in range(150))
    rows = [(i, made_text(draw, lang, 30), lang) for i, lang in enumerate([*SYLLABLES] * 10)]
    rows += [(100 + i, noise(letters), None) for i, letters in enumerate(["abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрст", "東京都大阪市京都府"] * 10)]
    kept = {r["doc_id"] for r in keep_known_languages(spark.createDataFrame(rows, "doc_id int, text string, lang string")).collect()}
    assert set(range(30)) <= kept and len(kept) < 35
