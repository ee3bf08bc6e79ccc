"""Byte-level BPE with a sentencepiece model built straight from a rank file.

A rank file lists byte strings in merge order. Each becomes a piece of a
sentencepiece BPE model: its bytes are written as printable characters, one
per byte, and its score is the negative rank, so sentencepiece merges in rank
order. The model's text normalisation is the identity. A text is split into
pre-tokens first and each is encoded on its own; decoding maps ids back to
their bytes.

Token ids are stored as little-endian unsigned 32-bit integers in one binary
value per text, the layout of training shards.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.llm.tables import table

RANK_FILE = "byte_bpe_50k.tiktoken"
#: Where a text is split before encoding: contractions, then runs of letters, digits, other signs and white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
_SPACE = r"\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"  # all of \p{White_Space}
#: Splits at white space only, by the same rules; no pre-token reaches over these borders.
WORD_PATTERN = f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
#: Characters of words whose ids a worker remembers before it starts anew.
REMEMBERED_CHARS = 3_000_000
GROUP_CHARS = 500_000


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file, in rank order."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, lines)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"the ranks in {path} are not 0 to {len(ranks) - 1}")
    return [ranks[i] for i in range(len(ranks))]


def byte_characters() -> dict[int, str]:
    """A printable character for each byte: itself where Latin-1 prints it, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol buffer field: bytes, a float or a small integer."""

    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 0x7F:
            out.append(n & 0x7F | 0x80)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def sentencepiece_model(pieces: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the ranks; the id after the last is unknown."""
    characters = byte_characters()
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    vocabulary = b"".join(
        _field(1, _field(1, "".join(map(characters.get, piece)).encode()) + _field(2, float(-rank)))
        for rank, piece in enumerate(pieces)
    )
    bpe = _field(3, 2) + _field(40, len(pieces))  # model type, id of the unknown piece
    bare = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)  # no prefix, no white space changes
    return vocabulary + unknown + _field(2, bpe) + _field(3, bare)


class ByteBpe:
    """Encodes texts with a serialised model, one per Python worker.

    Words repeat, so the ids of each distinct word are worked out once and then
    looked up.
    """

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.words = re.compile(WORD_PATTERN).findall
        self.pre_tokens = regex.compile(SPLIT_PATTERN).findall
        self.characters = byte_characters()
        self.known: dict[str, bytes] = {}
        self.chars = 0

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The packed ids of each text; new words are worked out for several texts at once."""
        group, chars = [], 0
        for text in texts:
            group.append(self.words(text))
            chars += len(text)
            if chars > GROUP_CHARS:
                yield from self._encode_group(group)
                group, chars = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, group: list[list[str]]) -> list[bytes]:
        words = set().union(*group)
        if self.chars > REMEMBERED_CHARS:
            self.known, self.chars = {}, 0
        self._learn(list(words.difference(self.known)))
        return [b"".join(map(self.known.__getitem__, words)) for words in group]

    def _learn(self, words: list[str]) -> None:
        self.chars += sum(map(len, words))
        # a run of letters, with or without a space before it, is one pre-token
        split = [[word] if word.removeprefix(" ").isalpha() else self.pre_tokens(word) for word in words]
        mapped = [token.encode().decode("latin-1").translate(self.characters) for tokens in split for token in tokens]
        encoded = iter(self.processor.encode(mapped, num_threads=1))
        for word, tokens in zip(words, split):
            self.known[word] = array("I", chain.from_iterable(islice(encoded, len(tokens)))).tobytes()


def decode_packed(ids: bytes, pieces: list[bytes]) -> bytes:
    """The bytes that packed ids stand for."""
    return b"".join(map(pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def tokenizer_file(folder: str | None = None) -> str:
    """The rank file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def _small(batches: Iterator[pa.Array], rows: int = 500) -> Iterator[pa.Array]:
    """Parts of the batches, so that a worker holds few results at a time."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch[at : at + rows]


def encode_texts(docs: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """Add ``ids``: the token ids of each whole text as packed little-endian 32-bit integers.

    A null text is encoded like an empty one, to no ids. An existing column
    ``ids`` is replaced; other columns stay.
    """
    model = docs.sparkSession.sparkContext.broadcast(sentencepiece_model(read_ranks(rank_file)))

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe(model.value)
        for texts in _small(batches):
            yield pa.array(list(bpe.encode(text.as_py() or "" for text in texts)), pa.binary())

    return docs.withColumn("ids", encode(F.col(text_col)))


def decode_ids(docs: DataFrame, rank_file: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``: the UTF-8 bytes that packed token ids stand for; null ids give no bytes."""
    pieces = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _small(batches):
            yield pa.array([decode_packed(x.as_py() or b"", pieces.value) for x in ids], pa.binary())

    return docs.withColumn("decoded", decode(F.col(ids_col)))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; per document its token count and digests of the ids and the decoded bytes."""
    path = tokenizer_file()
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, path).select("doc_id", "ids")
    return decode_ids(encoded, path).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
