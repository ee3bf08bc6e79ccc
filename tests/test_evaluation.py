"""Metric formulas, confusion cells and the prediction checks."""

from pyspark.sql import functions as F

from reviewscope.operators.evaluation import (
    best_model_per_slice,
    confusion_counts,
    current_predictions,
    prediction_validation,
    with_metrics,
)

METRIC_CASES = [
    ((3, 2, 1, 2), (0.625, 0.75, 0.6, 0.666667)),
    ((3, 0, 1, 0), (0.75, 0.75, 1.0, 0.857143)),
    ((0, 4, 0, 0), (1.0, 0.0, 0.0, 0.0)),
    ((0, 0, 2, 2), (0.0, 0.0, 0.0, 0.0)),
    ((0, 0, 0, 0), (0.0, 0.0, 0.0, 0.0)),
]


def test_metric_formulas(spark):
    df = spark.createDataFrame([c for c, _ in METRIC_CASES], "tp long, tn long, fp long, fn long")
    got = [
        tuple(round(r[m], 6) for m in ("accuracy", "precision", "recall", "f1_score"))
        for r in with_metrics(df).collect()
    ]
    assert got == [e for _, e in METRIC_CASES]


def test_unusable_predictions_count_nowhere_but_keep_their_slice(spark):
    rows = [("NB", "raw", 1, None, 1, "short"), ("NB", "raw", 2, 2, 0, "short"), ("NB", "raw", 3, 1, 1, None)]
    df = spark.createDataFrame(rows, "model_name string, data_type string, id long, prediction int, rating_label int, length_bucket string")
    got = {r["length_bucket"]: (r["tp"], r["tn"], r["fp"], r["fn"]) for r in confusion_counts(df).collect()}
    assert got == {"short": (0, 0, 0, 0), None: (1, 0, 0, 0)}


def test_current_predictions_latest_write_wins_and_is_idempotent(spark):
    rows = [
        ("NB", "raw", 1, 0, 0.2, "2013-01-01 00:00:00"),
        ("NB", "raw", 1, 1, 0.9, "2013-01-05 00:00:00"),
        ("NB", "raw", 1, 1, 0.9, "2013-01-05 00:00:00"),
        ("NB", "clean", 1, 0, 0.1, "2013-01-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "model_name string, data_type string, id long, prediction int, probability double, scored_at string").withColumn(
        "scored_at", F.to_timestamp("scored_at")
    )
    cur = current_predictions(df)
    got = sorted((r["data_type"], r["prediction"]) for r in cur.collect())
    assert got == [("clean", 0), ("raw", 1)]
    again = current_predictions(cur.unionByName(df))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, cur.collect()))


def test_best_model_ties(spark):
    rows = [("LR", "raw", "short", 0.5, 0.7), ("NB", "raw", "short", 0.5, 0.7), ("DT", "raw", "short", 0.5, 0.6)]
    df = spark.createDataFrame(rows, "model_name string, data_type string, length_bucket string, f1_score double, accuracy double")
    r = best_model_per_slice(df).first()
    assert (r["model_name"], r["n_models"]) == ("LR", 3)


def test_prediction_problems_in_order(spark):
    rows = [
        ("NB", "raw", 1, None, None),
        ("NB", "raw", 2, 2, 0.9),
        ("NB", "raw", 99, 1, 0.9),
        ("NB", "raw", 3, 1, None),
        ("NB", "raw", 4, 1, 1.5),
        ("NB", "raw", 5, 1, 0.5),
        ("NB", "raw", 6, 0, 0.2),
    ]
    cur = spark.createDataFrame(rows, "model_name string, data_type string, id long, prediction int, probability double")
    ids = spark.createDataFrame([(i,) for i in range(1, 7)], "id long")
    got = {r["id"]: r["problem"] for r in prediction_validation(cur, ids).collect()}
    assert got == {
        1: "null_prediction",
        2: "bad_class",
        99: "unknown_review",
        3: "null_probability",
        4: "bad_probability",
        5: "inconsistent",
    }


def test_probability_calibration_band_edges(spark):
    from reviewscope.operators.evaluation import probability_calibration

    # Made-up scored rows: band edges, exactly 1.0, and unusable probabilities.
    probs = [0.0, 0.1, 0.0999, 0.5, 0.95, 1.0, float("nan"), None, -0.1, 1.1]
    labels = [0, 1, 0, 1, 1, 1, 0, 1, 0, 1]
    rows = [("NB", "raw", i, 1, p, y) for i, (p, y) in enumerate(zip(probs, labels))]
    scored = spark.createDataFrame(
        rows, "model_name string, data_type string, id bigint, prediction int, probability double, rating_label int"
    )
    got = {r["bin"]: r for r in probability_calibration(scored).collect()}
    assert sorted(got, key=lambda b: -1 if b is None else b) == [None, 0, 1, 5, 9]
    assert (got[0]["n_rows"], got[0]["n_positive"]) == (2, 0)
    assert (got[1]["n_rows"], got[1]["n_positive"]) == (1, 1)
    assert (got[9]["n_rows"], got[9]["n_positive"]) == (2, 2)
    assert abs(got[9]["mean_probability"] - 0.975) < 1e-12
    unusable = got[None]
    assert (unusable["n_rows"], unusable["n_positive"]) == (4, 2)
    assert unusable["mean_probability"] is None and unusable["bin_low"] is None
    assert sum(r["n_rows"] for r in got.values()) == len(rows)


def test_archive_metric_drift_orders_runs_and_picks_one_row_per_run(spark):
    import datetime as dt

    from reviewscope.operators.evaluation import archive_metric_drift

    t = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    # Made-up archive rows: run 2 is archived twice at the same time with different
    # metrics, runs 3 and 4 share a timestamp, and one slice has no bucket.
    rows = [
        (1, t[0], "NB", "raw", "short", 0.5, 0.5, 0.5, 0.5),
        (2, t[1], "NB", "raw", "short", 0.6, 0.6, 0.6, 0.6),
        (2, t[1], "NB", "raw", "short", 0.7, 0.1, 0.1, 0.1),
        (4, t[2], "NB", "raw", "short", 0.4, 0.4, 0.4, 0.4),
        (3, t[2], "NB", "raw", "short", 0.8, 0.8, 0.8, 0.8),
        (1, t[0], "NB", "raw", None, 0.3, 0.3, 0.3, 0.3),
    ]
    archive = spark.createDataFrame(
        rows,
        "run_id bigint, computed_at timestamp, model_name string, data_type string, length_bucket string, "
        "accuracy float, precision float, recall float, f1_score float",
    )
    got = archive_metric_drift(archive).collect()
    short = sorted((r for r in got if r["length_bucket"] == "short"), key=lambda r: r["run_id"])
    assert [r["run_id"] for r in short] == [1, 2, 3, 4]
    assert [r["previous_run_id"] for r in short] == [None, 1, 2, 3]
    # The repeated run keeps the row with the greater accuracy.
    assert abs(short[1]["accuracy"] - 0.7) < 1e-6
    assert abs(short[1]["f1_score_change"] - (0.1 - 0.5)) < 1e-6
    assert [r["f1_regressed"] for r in short] == [None, True, False, True]
    (lone,) = [r for r in got if r["length_bucket"] is None]
    assert lone["previous_run_id"] is None and lone["accuracy_change"] is None
