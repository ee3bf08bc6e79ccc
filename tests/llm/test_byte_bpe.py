import os

import numpy as np
import pytest
import tiktoken

from reviewscope.llm.byte_bpe import ByteBpe, decode_ids, decode_packed, encode_texts, read_ranks, sentencepiece_model, tokenizer_file

if "TOKENIZER_DIR" not in os.environ:
    pytest.skip("TOKENIZER_DIR is not set", allow_module_level=True)

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [
    "", " ", "  \n\n\t x", "Hello there, it's 12½ o'clock!!  ", "été ñandú größe 東京 🙂👍🏽 \u200b\u2581_",
    "\x00\x1c\x1d\x1f a\x85b\u00a0\u2003c\u3000", "a" * 5000, " " * 3000 + "b", "<|endoftext|> <unk> <s>",
    "qzxj" * 700, "\r\n\r\n  if x:\r\n\treturn 'll 'LL", "\ufeff\ufffd\U0010ffff",
]


@pytest.fixture(scope="module")
def reference():
    ranks = {piece: rank for rank, piece in enumerate(read_ranks(tokenizer_file()))}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_every_piece_encodes_to_its_rank():
    pieces = read_ranks(tokenizer_file())
    bpe = ByteBpe(sentencepiece_model(pieces))
    mapped = ["".join(map(bpe.characters.get, piece)) for piece in pieces]
    assert bpe.processor.encode(mapped) == [[rank] for rank in range(len(pieces))]


def test_ids_equal_tiktoken_and_decode_to_the_text(spark, reference):
    rows = [(i, text, "mine") for i, text in enumerate(TEXTS)] + [(90, None, "mine"), (91, TEXTS[3], "mine"), (91, TEXTS[3], "mine")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids string")
    out = decode_ids(encode_texts(docs, tokenizer_file()), tokenizer_file()).collect()
    assert len(out) == len(rows)
    for row in out:
        text = row["text"] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == reference.encode_ordinary(text), text[:40]
        assert bytes(row["decoded"]) == text.encode()
    assert encode_texts(docs.limit(0), tokenizer_file()).count() == 0


def test_forgetting_pre_tokens_changes_nothing(monkeypatch, reference):
    monkeypatch.setattr("reviewscope.llm.byte_bpe.REMEMBERED_CHARS", 5)
    pieces = read_ranks(tokenizer_file())
    bpe = ByteBpe(sentencepiece_model(pieces))
    monkeypatch.setattr("reviewscope.llm.byte_bpe.GROUP_CHARS", 20)
    for text, ids in zip(TEXTS * 2, bpe.encode(TEXTS * 2), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(text)
        assert decode_packed(ids, pieces) == text.encode()
