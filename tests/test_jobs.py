"""Jobs over small made-up feeds with answers worked out by hand."""

import datetime as dt
import math
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from reviewscope.functions.split import split_of
from reviewscope.operators.models import MODEL_NAMES
from reviewscope.plans import jobs
from reviewscope.plans.experiment import SentimentExperiment, resume_experiment, resume_model_grid
from reviewscope.sources.feed import FEED_SCHEMA, read_review_csv
from reviewscope.sources.tables import TableStore, scan_table

LANDED = dt.datetime(2020, 1, 1)
COFFEE, GOOD = 492, 792  # hashed buckets of the two words


def write_feed(spark, folder, reviews):
    """(id, score, text) records as one delivered file in ``folder``, replacing what it held."""
    names = FEED_SCHEMA.fieldNames()
    rows = [
        {"id": str(i), "score": str(score), "text": text, "file_name": "a.csv", "line_no": n, "landed_at": LANDED}
        for n, (i, score, text) in enumerate(reviews, 2)
    ]
    feed = spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], FEED_SCHEMA)
    feed.write.mode("overwrite").parquet(f"{folder}/review_feed.parquet")
    return str(folder)


def two_kinds(first, count):
    """Praise with five stars and complaints with one star, in words of their own."""
    return [(i, 5, "good tasty coffee") if i % 2 else (i, 1, "awful stale juice") for i in range(first, first + count)]


def test_jobs_follow_a_changed_feed(spark, tmp_path):
    of_features = [jobs.feature_export_job, jobs.feature_import_job, jobs.join_features_labels_job]
    of_models = [
        jobs.naive_bayes_job, jobs.logistic_regression_job, jobs.decision_tree_job,
        jobs.random_forest_job, jobs.gradient_boosted_trees_job,
    ]
    jobs.feature_table_job(spark, write_feed(spark, tmp_path, two_kinds(1, 40)))
    ids = set(range(1001, 1041))
    folder = write_feed(spark, tmp_path, two_kinds(1001, 40))
    tests = {r["id"] for r in spark.range(1001, 1041).where(split_of(F.col("id"), 42, 20) == "test").collect()}
    for job in of_features:
        assert {r["id"] for r in job(spark, folder).collect()} == ids, job.__name__
    for job in of_models:
        rows = job(spark, folder).collect()
        assert {r["id"] for r in rows} == tests, job.__name__
        assert all(r["prediction"] == r["id"] % 2 for r in rows), job.__name__


def test_feature_jobs_on_two_reviews(spark, tmp_path):
    folder = write_feed(spark, tmp_path, [(1, 5, "Good coffee <br/>good"), (2, 1, "the coffee")])
    rare = math.log(3 / 2)  # in one review of two; a word in both weighs nothing
    exported = {(r["id"], r["data_type"]): r["features"] for r in jobs.feature_export_job(spark, folder).collect()}
    assert len(exported) == 4 and {len(v) for v in exported.values()} == {1024}
    assert exported[1, "clean"][GOOD] == pytest.approx(2 * rare) and exported[1, "clean"][COFFEE] == 0
    assert not any(exported[2, "clean"])
    imported = {r["id"]: (r["indices"], r["values"]) for r in jobs.feature_import_job(spark, folder).collect()}
    assert imported[1] == ([GOOD], [pytest.approx(2 * rare)]) and imported[2] == ([], [])
    joined = {(r["id"], r["data_type"]): r for r in jobs.join_features_labels_job(spark, folder).collect()}
    assert {k: r["label"] for k, r in joined.items()} == {(1, "raw"): 1, (1, "clean"): 1, (2, "raw"): 0, (2, "clean"): 0}
    assert joined[1, "raw"]["text"] == "Good coffee <br/>good" and joined[1, "clean"]["text"] == "good coffee good"
    sizes = {r["data_type"]: r["approx_distinct_tokens"] for r in jobs.approx_vocabulary_size_job(spark, folder).collect()}
    assert sizes == {"raw": 2, "clean": 2}


def test_tokens_that_cleaning_changes(spark, tmp_path):
    folder = write_feed(spark, tmp_path, [(1, 5, "nice <img src=cup>"), (2, 5, "nice cup"), (3, 5, None)])
    (row,) = jobs.token_variant_diff_job(spark, folder).collect()
    assert (row["id"], row["raw_tokens"], row["clean_tokens"]) == (1, ["nice", "img", "src", "cup"], ["nice"])


def test_colliding_tokens(spark, tmp_path):
    folder = write_feed(spark, tmp_path, [(1, 5, "hot milk"), (2, 5, "milk milk"), (3, 5, "coffee")])
    got = {r["data_type"]: (r["bucket"], r["n_tokens"], r["tokens"], r["n_docs"]) for r in jobs.hash_bucket_collisions_job(spark, folder).collect()}
    assert got == {"raw": (93, 2, ["hot", "milk"], 2), "clean": (93, 2, ["hot", "milk"], 2)}


def test_weights_from_training_reviews_only(spark, tmp_path):
    folder = write_feed(spark, tmp_path, [(i, 5, f"coffee {'good' if i <= 10 else ''}") for i in range(1, 41)])
    ids = spark.range(1, 41).withColumn("split", split_of(F.col("id"), 42, 20)).collect()
    train = [r["id"] for r in ids if r["split"] == "train"]
    assert 0 < len(train) < 40
    expected = math.log((len(train) + 1) / (sum(i <= 10 for i in train) + 1))
    for row in jobs.train_only_idf_features_job(spark, folder).collect():
        weights = dict(zip(row["indices"], row["values"]))
        assert weights.get(GOOD, 0) == pytest.approx(expected if row["id"] <= 10 else 0)


def test_length_quantiles(spark, tmp_path):
    folder = write_feed(spark, tmp_path, [(i, 5, "x" * i + "!") for i in range(1, 11)] + [(99, 5, "y" * 100)])
    got = {r["length_bucket"]: r for r in jobs.approx_length_quantiles_job(spark, folder).collect()}
    short = got["short"]
    assert (short["n_reviews"], short["clean_p50"], short["clean_p90"], short["raw_p50"], short["raw_p90"]) == (10, 5, 9, 6, 10)
    assert got["medium"]["clean_p90"] == 100


def test_minimum_slice_counts_the_test_reviews(spark, tmp_path):
    reviews = two_kinds(1, 60)
    rows = jobs.minimum_slice_job(spark, write_feed(spark, tmp_path, reviews)).collect()
    tests = [r["id"] for r in spark.range(1, 61).where(split_of(F.col("id"), 42, 20) == "test").collect()]
    good = sum(i % 2 for i in tests)
    assert 0 < good < len(tests)
    assert {(r["data_type"], r["length_bucket"]) for r in rows} == {("raw", "short"), ("clean", "short")}
    for r in rows:
        assert (r["tp"], r["tn"], r["fp"], r["fn"], r["accuracy"]) == (good, len(tests) - good, 0, 0, 1.0)


def test_stage_row_counts(spark, tmp_path):
    counts = {r["table_name"]: r["n_rows"] for r in jobs.stage_row_counts_job(spark, write_feed(spark, tmp_path, two_kinds(1, 40))).collect()}
    tests = spark.range(1, 41).where(split_of(F.col("id"), 42, 20) == "test").count()
    assert counts == {
        "reviews_raw": 40, "reviews_cleaned": 40, "reviews_labels": 40, "reviews_features": 80,
        "model_predictions": 10 * tests, "model_metrics": 10,
    }


def test_restart_replaces_tables_and_keeps_complete_pairs(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    feed = jobs.feed_of(spark, write_feed(spark, tmp_path, two_kinds(1, 41)))
    SentimentExperiment(store, feed).run()
    # a review that is no longer delivered, and metrics of a model that is gone
    stale = store.read("model_metrics").limit(1).withColumn("model_name", F.lit("OLD"))
    store.overwrite("model_metrics", store.read("model_metrics").unionByName(stale))
    resume_experiment(store, 6)
    assert store.read("model_metrics").where("model_name = 'OLD'").count() == 0
    feed = jobs.feed_of(spark, write_feed(spark, tmp_path, two_kinds(1, 40)))
    resume_experiment(store, 1, feed)
    for name in ("reviews_raw", "reviews_cleaned", "reviews_labels", "reviews_features"):
        assert store.read(name).where("id = 41").count() == 0, name

    # marked probabilities show which pairs are fitted again
    marked = store.read("model_predictions").withColumn("probability", F.lit(0.25))
    store.overwrite("model_predictions", marked.where("not (model_name = 'RF' and data_type = 'raw')"))
    resumed = resume_model_grid(store)
    fitted = resumed.where("probability <> 0.25").select("model_name", "data_type").distinct().collect()
    assert [tuple(r) for r in fitted] == [("RF", "raw")]
    assert resumed.select("model_name", "data_type").distinct().count() == 2 * len(MODEL_NAMES)


def test_upsert_matches_null_keys_and_drops_own_versions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = spark.createDataFrame([("NB", None, 0.5), ("NB", "short", 0.7)], "model string, bucket string, value double")
    for value in (0.1, 0.2):
        store.upsert("metrics", rows.withColumn("value", F.lit(value)), key=["model", "bucket"])
    store.upsert("metrics", rows.where("bucket is null"), key=["model", "bucket"])
    assert sorted(map(str, store.read("metrics").collect())) == sorted(
        ["Row(model='NB', bucket=None, value=0.5)", "Row(model='NB', bucket='short', value=0.2)"]
    )
    other = TableStore(spark, str(tmp_path))
    assert other.drop_old_versions("metrics") == 0
    assert store.drop_old_versions("metrics") == 2 and store.read("metrics").count() == 2


def test_csv_fields_are_picked_by_name_in_every_file(spark, tmp_path):
    (tmp_path / "a 1.csv").write_text("Id,Score,HelpfulnessNumerator,Text\n1,5,7,first\n2,4,6,second\n")
    (tmp_path / "b.csv").write_text("Text,HelpfulnessNumerator,Extra,Score,Id\nthird,8,x,1,3\n")
    (tmp_path / "c.csv").write_text("Id,Text\n4,fourth\n")
    feed = read_review_csv(spark, str(tmp_path))
    got = {r["id"]: (r["score"], r["helpfulness_numerator"], r["text"], r["line_no"]) for r in feed.collect()}
    assert got == {"1": ("5", "7", "first", 2), "2": ("4", "6", "second", 3), "3": ("1", "8", "third", 2), "4": (None, None, "fourth", 2)}


def test_tables_of_any_format(spark, tmp_path):
    rows = spark.range(5).withColumn("text", F.lit("a"))
    rows.write.parquet(str(tmp_path / "t.parquet"))
    rows.write.orc(str(tmp_path / "t.orc"))
    assert sorted(scan_table(spark, str(tmp_path), "t").collect()) == sorted(scan_table(spark, str(tmp_path), "t", "orc").collect())


def test_labels_read_no_text(spark, small_dir):
    plan = jobs.labels_per_variant_job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "score" in plan and "text#" not in plan
    weights = jobs.hashing_tf_job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "to_json" not in weights


SCRIPT = """
import sys
from pyspark.sql import SparkSession
from reviewscope.sources.tables import default_store
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", sys.argv[1]).getOrCreate())
store = default_store(spark, "/data/reviews")
if store.exists("numbers"):
    print("found", store.read("numbers").count())
else:
    store.overwrite("numbers", spark.range(7))
"""


def test_a_second_application_finds_the_tables(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    run = lambda: subprocess.run(
        [sys.executable, "-c", SCRIPT, str(tmp_path)], cwd=root, capture_output=True, text=True, check=True, timeout=300
    ).stdout
    assert "found" not in run() and "found 7" in run()
