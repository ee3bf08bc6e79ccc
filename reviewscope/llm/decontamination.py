"""Benchmark decontamination with Wu-Manber multi-pattern search over words.

Every window of ten consecutive words of a benchmark item is a pattern. The
search reads a text in jumps: a table keyed by a block of two neighbouring
words tells how far the next possible match end lies, so most words are never
looked at. Where a block ends a pattern, the patterns that share this ending
are compared word by word.

Words are runs of ASCII letters and digits and of any character beyond ASCII,
with A-Z lower-cased. An item shorter than a window is one pattern of all its
words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.llm.tables import delete, stored, table

WINDOW_WORDS = 10
#: Benchmark text searched for in one pass; a larger benchmark takes more. The tables of a pass take
#: some 90 times as much memory in each Python worker.
PASS_BYTES = 4 << 20

FOUND_TYPE = "struct<n_words:bigint,spans:array<struct<start:int,end:int>>,items:array<string>>"

_WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100))
_TO_WORDS = bytes(c if c in _WORD_BYTES else 0x20 for c in bytes(range(256)).lower())


def words_of(text: str | None) -> list[bytes]:
    return text.encode().translate(_TO_WORDS).split() if text else []


class PatternTables:
    """Shift table and suffix buckets for patterns of one length."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = defaultdict(dict)

    def add(self, pattern: tuple[bytes, ...], item: str | None) -> None:
        for end in range(self.block, self.length + 1):
            key = pattern[end - self.block : end]
            self.shift[key] = min(self.length - end, self.shift.get(key, self.length))
        items = self.buckets[pattern[-self.block :]].setdefault(pattern, set())
        if item is not None:
            items.add(item)

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """End position and items of every occurrence, from left to right."""
        length, block, shift = self.length, self.block, self.shift
        furthest = length - block + 1
        end = length
        while end <= len(words):
            key = tuple(words[end - block : end])
            step = shift.get(key, furthest)
            if step:
                end += step
                continue
            items = self.buckets[key].get(tuple(words[end - length : end]))
            if items is not None:
                yield end, items
            end += 1


def pattern_tables(items: list[tuple[object, str | None]], window: int = WINDOW_WORDS) -> list[PatternTables]:
    """The search tables of (item id, text) pairs, one per pattern length."""
    by_length: dict[int, PatternTables] = {}
    for item, text in items:
        words = tuple(words_of(text))
        length = min(window, len(words))
        if not length:
            continue
        tables = by_length.setdefault(length, PatternTables(length))
        for start in range(len(words) - length + 1):
            tables.add(words[start : start + length], None if item is None else str(item))
    return list(by_length.values())


def _merged(marks: bytearray) -> list[dict[str, int]]:
    spans, at = [], marks.find(1)
    while at >= 0:
        end = marks.find(0, at)
        end = len(marks) if end < 0 else end
        spans.append({"start": at, "end": end})
        at = marks.find(1, end)
    return spans


def _search_udf(tables) -> Column:
    @F.arrow_udf(FOUND_TYPE)
    def search(texts: pa.Array, before: pa.Array) -> pa.Array:
        out = []
        for text, known in zip(texts, before):
            words = words_of(text.as_py())
            known = known.as_py() or {"spans": [], "items": []}
            marks, items = bytearray(len(words)), set(known["items"])
            for span in known["spans"]:
                marks[span["start"] : span["end"]] = b"\1" * (span["end"] - span["start"])
            for patterns in tables.value:
                for end, found in patterns.search(words):
                    marks[end - patterns.length : end] = b"\1" * patterns.length
                    items |= found
            out.append({"n_words": len(words), "spans": _merged(marks), "items": sorted(items)})
        kind = pa.struct(
            [
                ("n_words", pa.int64()),
                ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                ("items", pa.list_(pa.string())),
            ]
        )
        return pa.array(out, kind)

    return search


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    window: int = WINDOW_WORDS,
    pass_bytes: int = PASS_BYTES,
    into: str = "found",
) -> DataFrame:
    """Add ``found``, or a column named ``into``: the word count, merged word spans that repeat benchmark text, and the items they come from.

    Spans count words, end exclusive; items are ids as text, sorted. A null or
    wordless text gives no words and no spans. Items without words are never
    found; an item without an id marks words but is not listed. An existing
    column of that name is replaced. Repeated rows get equal results. An empty
    benchmark finds nothing.

    The search tables are broadcast, ``pass_bytes`` of benchmark text at a time.
    The result of each pass but the last is stored, so that only one pass's
    tables are in memory, whatever the benchmark's size.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").where("text is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = max(1, -(-size // pass_bytes))
    found, before = docs.withColumn(into, F.lit(None).cast(FOUND_TYPE)), None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k) if passes > 1 else items
        tables = spark.sparkContext.broadcast(pattern_tables([tuple(r) for r in part.collect()], window))
        found = found.withColumn(into, _search_udf(tables)(F.col(text_col), F.col(into)))
        if k < passes - 1:
            found = stored(found, "benchmark_pass")
            tables.destroy()
            if before is not None:
                delete(before)
            before = found
    return found


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words repeat ten-word windows of benchmark items, and of which items."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, table(spark, data_dir, "benchmark"))
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.size("found.spans") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark window, with their own columns."""
    found = find_benchmark_text(docs, benchmark, into="_benchmark")
    return found.where(F.size("_benchmark.spans") == 0).select(*docs.columns)
