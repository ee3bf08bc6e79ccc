"""Classifiers on a separable set, naive Bayes against its closed form, and refusals."""

import math

import pytest
from pyspark.sql import functions as F

from reviewscope.operators.cleaning import clean_reviews, label_reviews
from reviewscope.operators.features import FeatureBuild, review_documents, vector_indices, vector_values
from reviewscope.operators.models import MODEL_NAMES, ModellingSet, OneClassTrainingData, model_grid, modelling_set
from reviewscope.plans.jobs import Reviews


def _reviews(spark, rows):
    raw = spark.createDataFrame(rows, "id bigint, score int, text string")
    cleaned = clean_reviews(raw)
    return raw, cleaned, label_reviews(cleaned)


def test_separable_set_is_learned_by_every_model(spark):
    rows = [(i, 5, "great coffee") if i % 2 == 0 else (i, 1, "terrible coffee") for i in range(200)]
    raw, cleaned, labels = _reviews(spark, rows)
    build = FeatureBuild(review_documents(raw, cleaned), num_features=32)
    modelling = ModellingSet(build.vectors(), labels)
    try:
        preds = model_grid(modelling.df, MODEL_NAMES, ["raw", "clean"]).join(
            labels.select("id", "rating_label"), "id"
        ).collect()
        tests = modelling.df.where("split = 'test'").select("id").distinct().count()
    finally:
        modelling.release()
        build.release()
    assert tests > 0
    assert len(preds) == tests * 2 * len(MODEL_NAMES)
    for r in preds:
        assert r["prediction"] == r["rating_label"], r
        assert 0.0 <= r["probability"] <= 1.0
        assert (r["prediction"] == 1) == (r["probability"] > 0.5)


def test_one_class_training_data_is_refused(spark):
    raw, cleaned, labels = _reviews(spark, [(i, 5, "great coffee") for i in range(50)])
    build = FeatureBuild(review_documents(raw, cleaned), num_features=32)
    modelling = ModellingSet(build.vectors(), labels)
    try:
        with pytest.raises(OneClassTrainingData):
            model_grid(modelling.df, ["NB"], ["raw"])
    finally:
        modelling.release()
        build.release()


def test_naive_bayes_matches_closed_form(spark, small_dir):
    r = Reviews(spark, small_dir)
    build = FeatureBuild(r.documents)
    modelling = ModellingSet(build.vectors(), r.labels)
    try:
        preds = {(p["data_type"], p["id"]): p for p in model_grid(modelling.df, ["NB"]).collect()}
        rows = modelling.df.select(
            "id", "data_type", "label", "split",
            vector_indices(F.col("features")).alias("i"), vector_values(F.col("features")).alias("v"),
        ).collect()
    finally:
        modelling.release()
        build.release()
    for variant in ("raw", "clean"):
        train = [x for x in rows if x["data_type"] == variant and x["split"] == "train"]
        n = len(train)
        prior, weight = {}, {}
        for c in (0, 1):
            docs = [x for x in train if x["label"] == c]
            prior[c] = math.log((len(docs) + 1) / (n + 2))
            s = [0.0] * 1024
            for x in docs:
                for j, v in zip(x["i"], x["v"]):
                    s[j] += v
            total = sum(s)
            weight[c] = [math.log((sj + 1) / (total + 1024)) for sj in s]
        tests = [x for x in rows if x["data_type"] == variant and x["split"] == "test"]
        assert len([k for k in preds if k[0] == variant]) == len(tests)
        for x in tests:
            score = {c: prior[c] + sum(v * weight[c][j] for j, v in zip(x["i"], x["v"])) for c in (0, 1)}
            expected = 1 if score[1] > score[0] else 0
            p = preds[(variant, x["id"])]
            assert p["prediction"] == expected
            m = max(score.values())
            prob = math.exp(score[1] - m) / (math.exp(score[0] - m) + math.exp(score[1] - m))
            assert math.isclose(p["probability"], prob, rel_tol=1e-6, abs_tol=1e-9)


def test_modelling_set_joins_only_the_columns_it_is_given(spark):
    features = spark.createDataFrame([(1, "raw", 3, "good milk"), (2, "raw", 1, "no label")], "id bigint, data_type string, n_buckets int, text_field string")
    labels = spark.createDataFrame([(1, 1)], "id bigint, rating_label int")
    rows = modelling_set(features, labels)
    assert rows.columns == ["id", "data_type", "n_buckets", "text", "label", "split"]
    assert [tuple(r)[:5] for r in rows.collect()] == [(1, "raw", 3, "good milk", 1)]
