"""The jobs over stored tables, each column against plain Python on tables with nulls and repeated rows."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken

from reviewscope.llm import byte_bpe, decontamination, language, near_duplicates, quality, sharding, web_archive
from tests.llm.test_byte_bpe import PATTERN
from tests.llm.test_decontamination import plain_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
sha256 = lambda data: hashlib.sha256(data).hexdigest()


def rows_of(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module")
def texts(odd_dir):
    return {row["doc_id"]: row["text"] for row in rows_of(odd_dir, "documents")}


def result_of(job, spark, folder, columns, key="doc_id"):
    rows = job(spark, folder).collect()
    found = {row[key]: tuple(row[c] for c in columns.split()) for row in rows}
    assert len(found) == len(rows)
    return found


def test_shards(spark, odd_dir, texts):
    got = result_of(sharding.document_shards, spark, odd_dir, "size text_crc32 law shard slot grown_shard")
    assert got.keys() == texts.keys()
    slots = defaultdict(list)
    for doc, (size, crc, law, shard, slot, grown) in got.items():
        data = (texts[doc] or "").encode()
        assert (size, law) == (len(data) + 1, "key") and crc == zlib.crc32(data)
        assert grown in (shard, 8)
        slots[shard].append(slot)
    assert slots.keys() == set(range(8)) and any(row[5] == 8 for row in got.values())
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_tokens(spark, odd_dir, texts):
    ranks = {piece: rank for rank, piece in enumerate(byte_bpe.read_ranks(byte_bpe.tokenizer_file()))}
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = {}
    for doc, text in texts.items():
        ids = plain.encode_ordinary(text or "")
        expected[doc] = (len(ids), sha256(np.array(ids, "<u4").tobytes()), sha256((text or "").encode()))
    assert result_of(byte_bpe.token_digests, spark, odd_dir, "n_tokens ids_sha256 decoded_sha256") == expected


def test_languages(spark, odd_dir):
    got = result_of(language.document_languages, spark, odd_dir, "held_out lang_pred score")
    docs = rows_of(odd_dir, "documents")
    learned = {row["lang"] for row in docs} - {None}
    judged = []
    for row in docs:
        held_out, predicted, score = got[row["doc_id"]]
        assert held_out == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1) and 0 <= score <= 1
        letters = any(c.isalpha() for c in row["text"] or "")
        assert predicted in learned if letters else predicted == "und"
        if held_out and letters and row["lang"]:
            judged.append(predicted == row["lang"])
    assert len(judged) > 100 and sum(judged) > 0.97 * len(judged)


def test_near_duplicates(spark, odd_dir, texts):
    sets, holders = {}, defaultdict(list)
    for doc, text in sorted(texts.items()):
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        for shingle in sets[doc]:
            holders[shingle].append(doc)
    group = {doc: doc for doc in texts}
    for doc, own in sets.items():
        shared = Counter(other for shingle in own for other in holders[shingle] if other < doc)
        for other, common in shared.items():
            if 100 * common >= 85 * (len(own) + len(sets[other]) - common) and group[doc] != group[other]:
                low, high = sorted((group[doc], group[other]))
                group = {d: low if g == high else g for d, g in group.items()}
    expected = {doc: (len(sets[doc]), group[doc], group[doc] == doc) for doc in texts}
    assert len(set(group.values())) < len(texts)
    assert result_of(near_duplicates.near_duplicates, spark, odd_dir, "n_shingles component_id kept") == expected


def test_quality(spark, odd_dir, texts):
    columns = "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept"
    got = result_of(quality.document_quality, spark, odd_dir, columns)
    assert got.keys() == texts.keys()
    for doc, text in texts.items():
        text = text or ""
        words = WORD.findall(text)
        lines = Counter(line for line in text.split("\n") if WORD.search(line))
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {at + k for at, window in enumerate(windows) if times[window] > 1 for k in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        measures = (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(lines.values()) - len(lines), len(repeated), failed,
        )
        assert got[doc][:-1] == measures, doc
        assert not (failed and got[doc][-1])
    assert any(row[-1] for row in got.values())


def test_benchmark_overlap(spark, odd_dir, texts):
    windows = defaultdict(set)
    for item in rows_of(odd_dir, "benchmark"):
        words = plain_words(item["text"])
        for start in range(max(1, len(words) - 9)) if words else ():
            windows[tuple(words[start : start + 10])].add(str(item["item_id"]))
    lengths = set(map(len, windows))
    expected = {}
    for doc, text in texts.items():
        words, hit, items = plain_words(text), set(), set()
        for length in lengths:
            for at in range(len(words) - length + 1):
                found = windows.get(tuple(words[at : at + length]))
                if found:
                    hit.update(range(at, at + length))
                    items |= found
        expected[doc] = (len(words), len(hit), len(items), sha256(",".join(sorted(items)).encode()), bool(hit))
    assert any(row[-1] for row in expected.values())
    columns = "n_words n_hit n_items items_sha256 contaminated"
    assert result_of(decontamination.benchmark_overlap, spark, odd_dir, columns) == expected


def test_archived_pages(spark, odd_dir):
    payloads = {row["page_id"]: (row["html"] or "").encode() for row in rows_of(odd_dir, "pages")}
    first = {}
    for page in sorted(payloads):
        first.setdefault(payloads[page], page)
    expected = {}
    for page, payload in payloads.items():
        revisit = len(payload) >= 100 and first[payload] != page
        expected[page] = (len(payload), sha256(payload), "revisit" if revisit else "response", first[payload] if revisit else None)
    columns = "payload_bytes payload_digest record_type refers_to"
    assert result_of(web_archive.archived_pages, spark, odd_dir, columns, "page_id") == expected
