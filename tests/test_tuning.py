"""Settings, training-set sizes and repeated texts on small made-up feeds."""

import pytest
from pyspark.sql import functions as F

from reviewscope.functions.split import split_bucket
from reviewscope.operators.models import OneClassTrainingData
from reviewscope.plans import jobs
from tests.test_jobs import two_kinds, write_feed


def places(spark, last):
    """The place of each id from 1 on in the split."""
    return {r["id"]: r["place"] for r in spark.range(1, last + 1).withColumn("place", split_bucket(F.col("id"))).collect()}


def test_more_training_reviews(spark, tmp_path):
    place = places(spark, 60)
    # one kind of review only among the first places, so the smallest training set lacks a class
    reviews = [(i, 5, "good tasty coffee") if place[i] < 8 or i % 2 else (i, 1, "awful stale juice") for i in place]
    rows = jobs.learning_curve_job(spark, write_feed(spark, tmp_path, reviews)).collect()
    positive = {i for i, score, _ in reviews if score == 5}
    tests = {i for i in place if place[i] >= 80}
    assert len(rows) == 40
    for r in rows:
        assert r["n_test"] == len(tests)
        assert r["n_train"] == sum(p < {10: 8, 25: 20, 50: 40, 100: 80}[r["train_percent"]] for p in place.values())
        if r["train_percent"] == 10:
            assert r["tp"] is r["fn"] is r["accuracy"] is r["f1_score"] is None
        else:
            assert r["tp"] + r["fn"] == len(tests & positive) and r["tp"] + r["fn"] + r["tn"] + r["fp"] == len(tests)
        if r["train_percent"] == 100:
            assert r["accuracy"] == 1.0


def test_texts_seen_in_training(spark, tmp_path):
    place = places(spark, 60)
    tests = sorted(i for i in place if place[i] >= 80)
    own = set(tests[::2])  # these have a word that no other review has, the others only differ in case and marks
    reviews = [
        (i, score, f"{text} number{i}" if i in own else text.upper() + "!" if i in tests else text)
        for i, score, text in two_kinds(1, 60)
    ]
    rows = jobs.train_test_leakage_job(spark, write_feed(spark, tmp_path, reviews)).collect()
    assert len(rows) == 20
    for r in rows:
        group = [i for i in tests if (i in own) != r["seen"]]
        assert r["n_test"] == len(group) and r["tp"] + r["fn"] == sum(i % 2 for i in group)


def test_one_class_is_refused(spark, tmp_path):
    folder = write_feed(spark, tmp_path, [(i, 5, "good") for i in range(20)])
    for job in (jobs.tune_models_job, jobs.train_test_leakage_job, jobs.run_through_connector_job):
        with pytest.raises(OneClassTrainingData):
            job(spark, folder)
