import itertools
import random

import numpy as np
import pytest

from reviewscope.llm.line_quality import LineModel, describe_lines, document_line_quality, score_line_quality

WORDS = "the quick river runs past old stone mills and quiet green fields where small birds sing each morning".split()


def good_line(draw):
    return " ".join(draw.choice(WORDS) for _ in range(draw.randint(4, 15))).capitalize() + "."


def bad_line(draw):
    words = [draw.choice(WORDS) for _ in range(draw.randint(4, 15))]
    return draw.choice([" | ".join(words), " ".join(w.upper() + "!!" for w in words), " ".join([words[0]] * 12)])


def document(draw, quality):
    """Bad documents start like good ones."""
    lines = [good_line(draw) for _ in range(draw.randint(1, 3))]
    return "\n".join(lines + [(good_line if quality else bad_line)(draw) for _ in range(draw.randint(4, 9))])


def test_marginals_equal_those_of_all_labellings():
    draw = np.random.RandomState(5)
    model, sizes = LineModel(), [4, 1, 1, 5, 3]
    model.weights, model.changes = draw.normal(size=model.weights.shape), draw.normal(size=(2, 2))
    features = draw.randint(0, 2, (sum(sizes), len(model.weights))).astype(float)
    first = np.zeros(len(features), bool)
    first[np.cumsum(sizes) - sizes] = True
    found, changes = model.marginals(features, first)
    expected, pairs = [], np.zeros((2, 2))
    for at, size in zip(np.cumsum(sizes) - sizes, sizes):
        own, before, after = (features[at : at + size] @ model.weights).T
        score = own + np.append(0, before[:-1]) + np.append(after[1:], 0)
        labellings = list(itertools.product((0, 1), repeat=size))
        weight = np.exp([sum(s * y for s, y in zip(score, ys)) + sum(model.changes[a, b] for a, b in zip(ys, ys[1:])) for ys in labellings])
        weight /= weight.sum()
        expected.extend(weight @ np.array(labellings))
        for ys, w in zip(labellings, weight):
            for a, b in zip(ys, ys[1:]):
                pairs[a, b] += w
    assert found == pytest.approx(np.array(expected)) and changes == pytest.approx(pairs)


def test_lines_are_measured_apart():
    codes, lengths = describe_lines("One two three.\n\n \t\nONE!! TWO!!\nOne two three.\nx x x x")
    assert list(lengths) == [12, 10, 12, 4] and len(set(codes.tolist())) == 4
    assert [len(part) for part in describe_lines(None)] == [len(part) for part in describe_lines(" \n")] == [0, 0]


def test_held_out_documents_and_lines(spark):
    draw = random.Random(6)
    rows = [(i, document(draw, i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").repartition(6)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id int, quality int")
    got = {r["doc_id"]: r for r in score_line_quality(docs, labels).collect()}
    assert sum((got[i]["score"] >= 0.5) == (i % 3 > 0) for i in range(300, 600)) >= 297
    bad = [got[i]["good_lines"] for i in range(300, 600, 3)]
    assert np.mean([lines[0] for lines in bad]) > 0.9 and np.mean([lines[-1] for lines in bad]) < 0.1


def test_odd_documents(spark):
    texts = [None, "", " \n\t", "fine.", "fine.", "word " * 200_000, "A|b!!\n" * 30_000, "\x00퟿ 東京"]
    rows = [(i, t, 0.1) for i, t in enumerate(texts)] + [(None, "fine.", 0.1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, score double")
    labels = spark.createDataFrame([(3, 1), (6, 0), (6, 1), (7, None), (None, 1), (99, 0)], "doc_id int, quality int")
    found = score_line_quality(docs, labels)
    got = {r["doc_id"]: r for r in found.collect()}
    assert found.columns == ["doc_id", "score", "good_lines"] and len(got) == 9
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert got[0]["good_lines"] == got[2]["good_lines"] == [] and len(got[6]["good_lines"]) == 30_000
    assert got[3]["score"] == got[4]["score"] == got[None]["score"] >= 0.5
    assert {r["score"] for r in score_line_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert score_line_quality(docs.limit(0), labels).collect() == []


def test_stored_documents(spark, small_dir):
    found = document_line_quality(spark, small_dir)
    assert found.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("score", "double"), ("predicted", "int")]
    got = {r["doc_id"]: r for r in found.collect()}
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").collect()
    right = [got[r["doc_id"]]["predicted"] == r["quality"] for r in labels if got[r["doc_id"]]["held_out"]]
    assert len(right) > 10 and np.mean(right) >= 0.9
    assert all(r["predicted"] == int(r["score"] >= 0.5) for r in got.values())
