import random
import re
import time

from reviewscope.llm.secrets import RULES, SecretRule, document_secrets, find_secrets, mandatory_trigrams, redact_secrets

PLAIN = {
    "assign": (re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}


def brute_force(text):
    spans = []
    for rank, (kind, (pattern, group, least)) in enumerate(PLAIN.items()):
        spans += [(m.start(), rank, kind, m.end()) for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


# all credentials below are made up for the test
PIECES = [
    "password", "Passwd", "TOKEN", "secret", "api_key", "apiKEY", " ", "  ", ":", "=", '"', "'", "abc", "abcdef", "x" * 30,
    "AKIA", "AKIA" + "Q7" * 8, "AKIA" + "Q7" * 7, "0123456789abcdef", "deadbeef", "é", "🙂", "\n", "-", "ghp_", "token: a: bcdefgh",
]


def made_texts():
    draw = random.Random(9)
    texts = ["".join(draw.choices(PIECES, k=draw.randrange(1, 12))) for _ in range(400)]
    return texts + [None, "", "é " * 60_000 + 'token = "' + "0a" * 20 + '"']


def test_base_spans_equal_brute_force(spark):
    texts = made_texts()
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[1], "x"), (None, texts[2], "x"), (None, "token=abcdefgh", "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, secrets string")
    got = find_secrets(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        assert [tuple(s) for s in row["secrets"] if s["kind"] in PLAIN] == brute_force(row["text"])
    assert find_secrets(docs.limit(0)).count() == 0


def test_trigram_queries():
    assert mandatory_trigrams("abc(de)?f") == [frozenset({"abc", "bcd", "cde", "def"}), frozenset({"abc", "bcf"})]
    assert mandatory_trigrams("ABC+d|x.yz!!") == [frozenset({"abc"}), frozenset({"yz!", "z!!"})]
    for none in ("[0-9a-f]+", "ab", "abc|.", "(abc)*", "abc?"):
        assert mandatory_trigrams(none) is None
    assert mandatory_trigrams("(ab|cd)" * 7 + "xyz") is None


def test_every_match_satisfies_its_query():
    for rule in RULES:
        sets = mandatory_trigrams(rule.pattern)
        for text in filter(None, made_texts()) if sets else ():
            for match in re.finditer(rule.pattern, text):
                assert any(all(t in match[0].lower() for t in trigrams) for trigrams in sets)


def test_redaction(spark):
    key = "ghp_" + "aB3" * 12
    texts = {1: "a token=0123456789abcdef0123456789abcdef b", 2: f"é{key}🙂{key}", 3: "clean", 4: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    got = redact_secrets(docs)
    assert got.columns == docs.columns
    assert dict(map(tuple, got.collect())) == {1: "a [secret] b", 2: "é[secret]🙂[secret]", 3: "clean", 4: None}
    assert redact_secrets(docs, rules=[SecretRule("short", "a.")]).where("text = '[secret]token'").count() == 0


def test_many_secrets_in_one_text(spark):
    pieces = [f"{i:024x}" if i % 3 else f"token={i:024x}" for i in range(20_000)]
    docs = spark.createDataFrame([(1, "é\n".join(pieces), "mine")], "doc_id int, text string, secrets string")
    began = time.monotonic()
    found = find_secrets(docs).first()["secrets"]
    assert [tuple(s) for s in found] == brute_force("é\n".join(pieces))
    row = redact_secrets(docs).first()
    assert row["text"] == "é\n".join(["[secret]"] * 20_000) and row["secrets"] == "mine"
    assert time.monotonic() - began < 60


def test_stored_documents(spark, small_dir):
    texts = dict(map(tuple, spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()))
    for row in document_secrets(spark, small_dir).collect():
        spans = [tuple(s.split(":")) for s in row["spans"].split(",") if s]
        assert [(k, int(a), int(b)) for k, a, b in spans if k in PLAIN] == brute_force(texts[row["doc_id"]])
