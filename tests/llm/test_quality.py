import random
import re

from reviewscope.llm.quality import judge_quality, text_measures

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = {}
    for i, window in enumerate(windows):
        seen.setdefault(window, []).append(i)
    covered = {i + k for places in seen.values() if len(places) > 1 for i in places for k in range(3)}
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered),
    }


def test_measures_equal_brute_force(spark):
    draw = random.Random(1)
    texts = [None, "", " \n\t ", "a", "a a", "a a a", "a a a a", "\x0b x\x1cy z \r\n#é*\n#é*\n", "q\n\n q\nq", "🙂|<>&% $"]
    texts += ["".join(draw.choices("ab \n", k=draw.randrange(60))) for _ in range(150)]
    texts += ["der " * 20_000, " ".join(map(str, range(20_000))), " ".join(map(str, range(20_000)))]
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)], "id int, text string, lang string, n_words int")
    rows = text_measures(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        row = row.asDict()
        assert row.pop("lang") == "x"
        assert plain_measures(texts[row.pop("id")]) == row
    assert text_measures(docs.limit(0)).count() == 0


def test_thresholds_adapt_to_the_kind(spark):
    draw = random.Random(2)
    word = lambda n: "".join(draw.choices("abcdefgh", k=n))
    plain = lambda: " ".join(word(5) for _ in range(80))
    tables = lambda: " | ".join(word(5) for _ in range(80))
    rows = [(i, plain(), "en", "news") for i in range(300)] + [(1000 + i, tables(), "en", "data") for i in range(300)]
    rows += [(2000, tables(), "en", "news"), (2001, "word " * 60, "en", "news"), (2002, "too short", "en", "news")]
    rows += [(3000 + i, plain(), "en", f"rare-{i}") for i in range(5)] + [(4000, plain(), None, None), (4001, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")
    got = {r["doc_id"]: r for r in judge_quality(docs).collect()}
    assert len(got) == len(rows)
    assert {i for i, r in got.items() if not r["kept"]} == {2000, 2001, 2002, 4001}
    assert "symbols" in got[2000]["failed_rules"] and not got[2000]["base_failed"]
    assert got[2001]["base_failed"] and got[2002]["base_failed"] and got[4001]["base_failed"]
    assert judge_quality(docs.limit(0)).count() == 0


def test_one_more_text_changes_little(spark):
    draw = random.Random(7)
    text = lambda share: " ".join("".join(draw.choices("abcdefgh", k=5)) + " |" * (draw.random() < share) for _ in range(80))
    rows = [(i, text(0.05), "en", "news", "x") for i in range(400)]
    rows += [(1000 + i, text(draw.uniform(0, 0.9)), "en", "data", "x") for i in range(130)]
    kept = []
    for more in (29, 30, 99, 100):
        docs = spark.createDataFrame(rows[: 400 + more], "doc_id int, text string, lang string, source string, failed_rules string")
        kept.append({r["doc_id"] for r in judge_quality(docs).where("kept").collect()})
    assert len(kept[0] ^ kept[1]) < 5 and len(kept[2] ^ kept[3]) < 5
    assert 400 < len(kept[0]) < 427
