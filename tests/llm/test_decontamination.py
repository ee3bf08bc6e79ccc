import random
import re

from reviewscope.llm.decontamination import drop_contaminated, find_benchmark_text, pattern_tables, words_of

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(lowered)


def brute_force(text, items, window):
    words, marks, found = plain_words(text), set(), set()
    for item, item_text in items:
        pattern = plain_words(item_text)
        length = min(window, len(pattern))
        for start in range(len(pattern) - length + 1) if length else ():
            piece = pattern[start : start + length]
            for at in range(len(words) - length + 1):
                if words[at : at + length] == piece:
                    marks.update(range(at, at + length))
                    found.add(str(item))
    return len(words), len(marks), sorted(found)


def test_words_follow_the_character_rule():
    text = "Don't STOP_now; Été-42 \u00a0x\x7fİ\x00ok"
    assert [w.decode() for w in words_of(text)] == plain_words(text)
    assert words_of(None) == words_of("") == words_of("?! .") == []


def test_search_equals_brute_force(spark):
    draw = random.Random(7)
    text = lambda n: " ".join(draw.choice("ab") for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([1, 2, 3, 5, 6, 7, 9, 12])][2:] + [(90, ""), (91, None), (92, "b a B. a, b")]
    docs = [(i, text(draw.randrange(0, 40))) for i in range(60)] + [(100, None), (101, ""), (102, "...")]
    docs += [(103, "x " * 5000 + items[-4][1]), (103, "x " * 5000 + items[-4][1])]
    bench = spark.createDataFrame(items, "item_id int, text string")
    for pass_bytes in (1 << 20, 20):  # one pass, and several
        got = find_benchmark_text(
            spark.createDataFrame([(*d, "kept") for d in docs], "doc_id int, text string, found string"),
            bench, window=6, pass_bytes=pass_bytes,
        ).collect()
        assert len(got) == len(docs)
        texts = dict(docs)
        for row in got:
            hit = sum(s["end"] - s["start"] for s in row["found"]["spans"])
            assert (row["found"]["n_words"], hit, row["found"]["items"]) == brute_force(texts[row["doc_id"]], items, 6)


def test_absent_blocks_are_jumped_over():
    (tables,) = pattern_tables([(1, "one two three four five six seven eight nine ten")])
    assert tables.shift.get((b"x", b"y"), 9) == 9 and tables.shift[(b"one", b"two")] == 8
    assert [end for end, _ in tables.search(words_of("x y one two three four five six seven eight nine ten z"))] == [12]


def test_empty_tables_and_kept_columns(spark):
    docs = spark.createDataFrame([(1, "a b c", "en"), (2, "d e f", None)], "doc_id int, text string, lang string")
    bench = spark.createDataFrame([(1, "b c")], "item_id int, text string")
    assert drop_contaminated(docs, bench.limit(0)).count() == 2
    assert drop_contaminated(docs.limit(0), bench).count() == 0
    left = drop_contaminated(docs, bench)
    assert left.columns == docs.columns and [r.doc_id for r in left.collect()] == [2]
    assert drop_contaminated(docs.withColumnRenamed("lang", "found"), bench).first()["found"] is None
