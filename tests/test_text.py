"""Cleaning, token, bucket, label and integer-parsing rules on hand-made rows."""

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from reviewscope.functions import clean_text, length_bucket, lenient_int, rating_label, strip_html_tags
from reviewscope.functions.text import strip_symbols
from reviewscope.operators.features import remove_stop_words, tokenize_column

CLEANING = [
    ("Great <br />Coffee!!", "great coffee", ["great", "coffee"], ["great", "coffee"]),
    ("Didn't like it, NOT good", "didn t like it not good", ["didn", "like", "good"], ["didn", "like", "good"]),
    ("Café_au_lait 100%", "caf au lait 100", ["caf", "_au_lait", "100"], ["caf", "lait", "100"]),
    ('<a href="http://x.io">link</a>', "link", ["href", "http", "link"], ["link"]),
    ("3 < 5 and 7 > 2", "3 2", [], []),
    ("a &amp; b", "a amp b", ["amp"], ["amp"]),
    ("İstanbul", "i stanbul", ["stanbul"], ["stanbul"]),
    ("<>", "", [], []),
    ("  \t\r\n ", "", [], []),
    ("", "", [], []),
]


def test_cleaning_and_tokens(spark):
    df = spark.createDataFrame([(i, t) for i, (t, *_rest) in enumerate(CLEANING)], "id int, text string")
    out = df.select(
        "id",
        clean_text(F.col("text")).alias("clean"),
        tokenize_column(F.col("text")).alias("rt"),
    ).withColumn("ct", tokenize_column(F.col("clean")))
    out = remove_stop_words(remove_stop_words(out, "rt", "raw_tokens"), "ct", "clean_tokens")
    got = {r["id"]: (r["clean"], r["raw_tokens"], r["clean_tokens"]) for r in out.collect()}
    for i, (_text, cleaned, raw_tokens, clean_tokens) in enumerate(CLEANING):
        assert got[i] == (cleaned, raw_tokens, clean_tokens), CLEANING[i]


def test_null_text_cleans_to_null_and_is_long(spark):
    df = spark.createDataFrame([(None,)], "text string")
    r = df.select(clean_text(F.col("text")).alias("c")).select(
        "c", length_bucket(F.length("c")).alias("b")
    ).first()
    assert r["c"] is None and r["b"] == "long"


def test_stray_brackets_remove_prose(spark):
    df = spark.createDataFrame([("ok <3 but not sure > maybe",), ("a<>b",)], "text string")
    got = [r[0] for r in df.select(strip_html_tags(F.col("text"))).collect()]
    assert got == ["ok   maybe", "a<>b"]


def test_every_character_is_a_symbol_unless_letter_digit_or_white_space(spark):
    codes = [*range(0x3000), 0xD7FF, 0xE000, 0xFFFF, 0x10000, 0x1F600, 0x10FFFF]
    df = spark.createDataFrame([(c, f"a{chr(c)}{chr(c)}b") for c in codes], "code int, text string")
    changed = {r["code"] for r in df.where(strip_symbols(F.col("text")) == "a  b").collect()}
    kept = {ord(c) for c in "abcdefghijklmnopqrstuvwxyz0123456789\t\n\x0b\f\r"}
    assert changed == set(codes) - kept
    assert df.where(F.col("code").isin(list(kept)) & (strip_symbols(F.col("text")) != F.col("text"))).isEmpty()


def test_bucket_and_label_boundaries(spark):
    lengths = spark.createDataFrame([(x,) for x in (0, 49, 50, 199, 200, None)], "n int")
    assert [r[0] for r in lengths.select(length_bucket(F.col("n"))).collect()] == [
        "short", "short", "medium", "medium", "long", "long"
    ]
    scores = spark.createDataFrame([(x,) for x in (0, 1, 3, 4, 5, 6, None)], "s int")
    assert [r[0] for r in scores.select(rating_label(F.col("s"))).collect()] == [0, 0, 0, 1, 1, 1, 0]


def test_lenient_int(spark):
    # Arabic-Indic digits, spaced and signed values, and junk; every failure is 0.
    cases = {" 4 ": 4, "007": 7, "-1": -1, "+3": 3, "4.0": 0, "": 0, "n/a": 0, "1_000": 0, "1e6": 0,
             "1,024": 0, "5 stars": 0, "١٢": 0, None: 0, "99999999999": 0}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r["v"]: r["p"] for r in df.select("v", lenient_int(F.col("v"), "int").alias("p")).collect()}
    assert got == cases
    big = spark.createDataFrame([("99999999999",)], "v string").select(lenient_int(F.col("v"), "bigint")).first()[0]
    assert big == 99999999999


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(codec="utf-8"), max_size=40), min_size=1, max_size=60))
def test_cleaning_is_idempotent_and_canonical(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    once = df.select(clean_text(F.col("text")).alias("c"))
    rows = once.select("c", clean_text(F.col("c")).alias("cc")).collect()
    import re

    for r in rows:
        assert r["c"] == r["cc"]
        assert re.fullmatch(r"([a-z0-9]+( [a-z0-9]+)*)?", r["c"])
