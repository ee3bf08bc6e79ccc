"""Bursts, rating shifts, trust, phrases and review versions against plain Python over small made-up reviews."""

import datetime as dt
import itertools
import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reviewscope.operators.phrases import frequent_phrases
from reviewscope.operators.trends import review_bursts, review_facts, sentiment_change_points
from reviewscope.operators.trust import f1_range, metric_confidence, reviewer_trust, versions_when_scored
from reviewscope.sources.feed import FEED_SCHEMA

FACTS = "id int, product_id string, user_id string, score int, written bigint"
DAY = 86_400


def made_up_facts():
    """One popular product, some reviews within a second, and nulls and useless scores here and there."""
    draw = random.Random(3)
    rows, at = [], 1_300_000_000
    for i in range(900):
        at += draw.choice([0, 1, 2, 5, 3_000, 40_000, 3 * DAY]) if draw.random() < 0.9 else 0
        product = draw.choice(["hot", "hot", "b", "c", "d", f"rare{draw.randrange(40)}", None])
        rows.append((i, product, draw.choice([f"u{draw.randrange(30)}", "busy", None]), draw.choice([0, 1, 3, 4, 5, 5, 6]), at if i % 17 else None))
    return rows


def bursts_of(times):
    """(start, end, members) by position in the sorted ``times``."""
    if len(times) < 2:
        return
    gaps = [b - a for a, b in zip(times, times[1:])]
    most, start = statistics.median(gaps) / 2, 0
    for end, gap in enumerate([*gaps, math.inf]):
        if gap > most:
            if end - start >= 4:
                yield start, end
            start = end + 1


def test_bursts(spark):
    rows, expected = made_up_facts(), set()
    for kind, column in (("product", 1), ("reviewer", 2)):
        groups = defaultdict(list)
        for row in rows:
            if row[column] is not None and row[4] is not None:
                groups[row[column]].append((row[4], int(row[3] > 3)))
        for code, reviews in groups.items():
            reviews.sort()
            for a, b in bursts_of([at for at, _ in reviews]):
                expected.add((kind, code, reviews[a][0], reviews[b][0], b - a + 1, sum(y for _, y in reviews[a : b + 1])))
    found = review_bursts(spark.createDataFrame(rows, FACTS).repartition(5))
    seconds = [F.unix_seconds(c).alias(c) for c in ("started_at", "ended_at")]
    assert {tuple(r) for r in found.select("kind", "code", *seconds, "n_reviews", "n_positive").collect()} == expected
    assert len(expected) > 10 and {row[0] for row in expected} == {"product", "reviewer"}


def test_rating_shifts(spark):
    rows, days = made_up_facts(), defaultdict(lambda: defaultdict(list))
    for _, product, _, score, written in rows:
        if product and written and 1 <= score <= 5:
            days[product][written // DAY].append(score)
    expected = {}
    for product, by_day in days.items():
        scores = [s for own in by_day.values() for s in own]
        best = 0, None
        for day in sorted(by_day)[1:]:
            before = [s for d, own in by_day.items() if d < day for s in own]
            after = [s for d, own in by_day.items() if d >= day for s in own]
            if sd := statistics.pstdev(scores):
                shift = (statistics.mean(after) - statistics.mean(before)) * math.sqrt(len(before) * len(after) / len(scores)) / sd
                if best[1] is None or abs(shift) > abs(best[0]) * (1 + 1e-9):
                    best = shift, (dt.date(1970, 1, 1) + dt.timedelta(day), len(before), len(after), statistics.mean(before), statistics.mean(after))
        if best[1]:
            expected[product] = (*best[1], best[0])
    found = {r["product_id"]: tuple(r)[1:] for r in sentiment_change_points(spark.createDataFrame(rows, FACTS)).collect()}
    assert set(found) == set(expected) and len(found) > 10
    assert all(found[p][:3] == expected[p][:3] for p in found)
    assert all(found[p][3:] == pytest.approx(expected[p][3:]) for p in found)


def test_trust(spark):
    rows = made_up_facts()
    used = [(u, p, s) for _, p, u, s, _ in rows if u and p and 1 <= s <= 5]
    trust = dict.fromkeys((u for u, _, _ in used), 1.0)
    for _ in range(20):
        stars, weight, errors = Counter(), Counter(), defaultdict(list)
        for u, p, s in used:
            stars[p] += trust[u] * s
            weight[p] += trust[u]
        for u, p, s in used:
            errors[u].append((s - stars[p] / weight[p]) ** 2)
        trust = {u: 1 / (1 + statistics.mean(own)) for u, own in errors.items()}
    alone = (10_000, "only mine", "alone", 2, None)
    found = {r["user_id"]: r for r in reviewer_trust(spark.createDataFrame([*rows, alone], FACTS)).collect()}
    assert found.pop("alone")["trust"] == 1
    assert {u: r["trust"] for u, r in found.items()} == pytest.approx(trust)
    assert {u: r["n_reviews"] for u, r in found.items()} == Counter(u for u, _, _ in used)


def test_facts_are_those_of_the_kept_record(spark):
    names, early, late = FEED_SCHEMA.fieldNames(), dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1)
    records = [
        dict(id="7", landed_at=late, score="2", review_time="1577000000", product_id="a"),
        dict(id="7", landed_at=early, score="5", review_time="1576000000", product_id="b"),
        dict(id="8", landed_at=early, score="x", review_time="1577900000", product_id="a"),
    ]
    feed = spark.createDataFrame([tuple({"file_name": "f", "line_no": 2, **r}.get(n) for n in names) for r in records], FEED_SCHEMA)
    got = {r["id"]: (r["product_id"], r["score"], r["written"]) for r in review_facts(feed).collect()}
    assert got == {7: ("a", 2, 1_577_000_000), 8: ("a", 0, None)}


def phrases_of(text):
    words = text.split(" ")
    return {" ".join(words[a:b]) for a, b in itertools.combinations(range(len(words) + 1), 2) if b - a > 1}


@pytest.mark.parametrize("share", [0.01, 0.04])
def test_phrases(spark, share):
    draw = random.Random(4)
    stock = ["it broke after one day and then it broke again so i sent it back to them", "would not buy", "no no no no", "so so good"]
    texts = [" ".join([*draw.choices("a b c d".split(), k=draw.randrange(6)), draw.choice(stock), *draw.choices("a b".split(), k=draw.randrange(3))]) for _ in range(120)]
    rows = [(i, text, int(i % 3 == 0)) for i, text in enumerate([*texts, "", "", "one"])]
    counts = [Counter(p for _, text, label in rows if label == kind for p in phrases_of(text)) for kind in (0, 1)]
    n = sum(label == 0 for _, _, label in rows)
    frequent = {p: c for p, c in counts[0].items() if c >= share * n}
    covered = {(part, c) for p, c in frequent.items() for part in (p.rsplit(" ", 1)[0], p.split(" ", 1)[1])}
    expected = {(p, len(p.split()), c, counts[1][p]) for p, c in frequent.items() if (p, c) not in covered}
    frame = spark.createDataFrame(rows, "id bigint, clean_text string, rating_label int").repartition(4)
    assert {tuple(r) for r in frequent_phrases(frame, frame, share).collect()} == expected
    assert max(size for _, size, _, _ in expected) > 16


def test_versions_when_scored(spark):
    names, day = FEED_SCHEMA.fieldNames(), lambda n: dt.datetime(2020, 1, n)
    records = [("1", 2, "5", "good", 9), ("1", 2, "1", "bad", 3), ("1", 6, "2", "good", 2), ("2", 4, "4", None, 2), ("2", 8, "4", "", 2)]
    feed = [dict(id=i, landed_at=day(d), score=s, text=t, file_name="f", line_no=n) for i, d, s, t, n in records]
    feed = spark.createDataFrame([tuple(r.get(name) for name in names) for r in feed], FEED_SCHEMA)
    made = [(1, 1, 1), (1, 1, 2), (1, 1, 2), (1, 0, 7), (2, 1, 5), (2, 2, 5), (2, None, 6), (9, 1, 5)]
    scores = spark.createDataFrame([("NB", "raw", i, p, day(d)) for i, p, d in made], "model_name string, data_type string, id bigint, prediction int, scored_at timestamp")
    got = sorted(tuple(r)[2:] for r in versions_when_scored(scores, feed).collect())
    assert got == [
        (1, day(1), 1, None, None, 0, None, None, False),
        (1, day(2), 1, day(2), 1, 0, False, True, False),
        (1, day(7), 0, day(6), 0, 0, False, True, True),
        (2, day(5), 1, day(4), 1, 1, False, True, True),
    ]


@pytest.mark.parametrize("cells", [(3, 1, 1, 1), (5, 0, 0, 2), (1, 8, 0, 1), (0, 3, 1, 2), (6, 0, 0, 0)])
def test_f1_range_against_all_resamples(cells):
    tp, tn, fp, fn = cells
    n, chance = sum(cells), Counter()
    for a in range(n + 1):
        for b in range(n + 1 - a):
            for c in range(n + 1 - a - b):
                ways = math.factorial(n) / math.prod(map(math.factorial, (a, b, c, n - a - b - c)))
                chance[round(2 * a / (2 * a + b + c), 9) if a else 0.0] += ways * (tp / n) ** a * (fp / n) ** b * (fn / n) ** c * (tn / n) ** (n - a - b - c)
    low, high = (round(end, 9) for end in f1_range(*cells))
    total = lambda keep: sum(p for f1, p in chance.items() if keep(f1))
    assert total(lambda f1: f1 < low) <= 0.05 and total(lambda f1: f1 <= low) >= 0.005
    assert total(lambda f1: f1 > high) <= 0.05 and total(lambda f1: f1 >= high) >= 0.005


def test_slices_without_counts_have_no_range(spark):
    counts = spark.createDataFrame([("NB", "raw", None, 4, 0, 0, 0), ("NB", "raw", "long", 0, 0, 0, 0)], "model_name string, data_type string, length_bucket string, tp bigint, tn bigint, fp bigint, fn bigint")
    assert sorted(tuple(r)[3:] for r in metric_confidence(counts).collect()) == [(0, 0.0, None, None), (4, 1.0, 1.0, 1.0)]
