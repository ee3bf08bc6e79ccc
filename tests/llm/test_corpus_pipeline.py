import os

import numpy as np
import pytest

import corpus_pipeline

if "TOKENIZER_DIR" not in os.environ:
    pytest.skip("TOKENIZER_DIR is not set", allow_module_level=True)

KEPT = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_decisions_take_effect(spark, tmp_path):
    words = lambda start: " ".join(f"word{'abcdefghij'[i % 10]}{i}" for i in range(start, start + 60))
    leak = "one two three four five six seven eight nine ten eleven"
    key = "ghp_" + "aB3" * 12  # made up for the test
    rows = [
        (1, words(0), "en"), (2, words(0), "en"), (3, words(0) + " more", "en"), (4, "12 ?!", "en"), (5, None, "en"),
        (6, words(100) + " " + leak.upper(), "en"), (7, words(200) + " " + key, None), (8, "short one", "de"),
    ]
    docs = [(i, t, lang, "s", len(t or "")) for i, t, lang in rows]
    spark.createDataFrame(docs, KEPT).write.parquet(str(tmp_path / "documents.parquet"))
    bench = spark.createDataFrame([(1, leak)], "item_id int, text string")
    bench.write.parquet(str(tmp_path / "benchmark.parquet"))
    got = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert {i: r["text"] for i, r in got.items()} == {1: words(0), 7: words(200) + " [secret]", 8: "short one"}
    assert all(len(np.frombuffer(r["ids"], "<u4")) == r["n_tokens"] > 0 for r in got.values())


def test_stages_keep_the_columns_of_odd_rows(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    unnamed = docs.limit(20).selectExpr("cast(null as bigint) as doc_id", "text", "lang", "source", "n_chars")
    repeated = docs.limit(20).selectExpr("5L as doc_id", "text", "lang", "source", "n_chars")
    for rows in (docs.limit(0), unnamed.unionByName(repeated).unionByName(repeated)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, rows, odd_dir)
            assert out.dtypes == docs.dtypes, name
            assert out.count() <= rows.count()
        assert corpus_pipeline.STAGES[-1][1](spark, rows, odd_dir).count() == rows.count()
