"""Document quality from the lines of a text, labelled by a conditional random field.

Each line is good or bad. A linear-chain conditional random field weighs what a line
and its neighbours look like, and how often the label changes from line to line. A
document's quality follows from the probabilities of its lines, weighted by length.
Only documents need labels: the model is first fitted as if all lines of a document
were like the document, and again after the good lines of bad documents are told apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.llm.language import is_held_out
from reviewscope.llm.tables import stored, table

#: The classifier is fitted on so many labelled texts, drawn by checksum, of so many lines at most,
MOST_TEXTS = 4_000
MOST_LINES = 1_000
#: and on so many lines altogether.
MOST_FITTED_LINES = 200_000

#: What is measured per line, with the steps at which a measure counts as higher.
MEASURES = {
    "words": (3, 10, 50),
    "letters per word": (3, 8, 12, 20),
    "share of words in capitals": (0.2, 0.5, 0.9),
    "share of words that are numbers": (0.1, 0.3, 0.6),
    "symbols per word": (0.05, 0.2, 0.5, 1),
    "runs of marks per word": (0.05, 0.2, 0.5, 0.9),
    "share of words equal to the one before": (0.05, 0.2, 0.5),
    "share of words that the line has before": (0.3, 0.5, 0.8),
    "equal to an earlier line": (0,),
    "no mark at the end": (0,),
}
_PLACES = np.repeat(np.arange(len(MEASURES)), [len(steps) for steps in MEASURES.values()])
_STEPS = np.concatenate([*MEASURES.values()])
_SYMBOL = re.compile(r"[^\w\s.,;:!?'\"()-]")
_MARKS = re.compile(r"[^\w\s]{2,}")


def describe_lines(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """For each line with words: the steps that its measures pass, as bits, and its length without blanks."""
    rows, seen = [], set()
    for line in (text or "").split("\n"):
        if words := line.split():
            count, together = len(words), "".join(words)
            rows.append(
                (
                    count,
                    len(together) / count,
                    sum(map(str.isupper, words)) / count,
                    sum(map(str.isdecimal, words)) / count,
                    len(_SYMBOL.findall(together)) / count,
                    len(_MARKS.findall(line)) / count,
                    sum(map(eq, words, words[1:])) / count,
                    1 - len(set(words)) / count,
                    together in seen,
                    together[-1].isalnum(),
                )
            )
            seen.add(together)
    measures = np.array(rows, float).reshape(-1, len(MEASURES))
    return (measures[:, _PLACES] > _STEPS) @ (1 << np.arange(len(_STEPS))), np.rint(measures[:, 0] * measures[:, 1]).astype(np.int64)


def running_products(steps: np.ndarray, span: int) -> np.ndarray:
    """For each 2 x 2 matrix, its product with at least ``span`` - 1 before it, scaled to a largest entry of 1."""
    products, reach = np.ascontiguousarray(steps.reshape(-1, 4).T), 1
    products /= products.max(axis=0)
    while reach < min(span, len(steps)):
        (a, b, c, d), (e, f, g, h) = products[:, :-reach], products[:, reach:]
        longer = np.stack([a * e + b * g, a * f + b * h, c * e + d * g, c * f + d * h])
        products[:, reach:] = longer / longer.max(axis=0)
        reach *= 2
    return products.T.reshape(-1, 2, 2)


class LineModel:
    """Weights of a line's, its predecessor's and its successor's features, and of label changes."""

    def __init__(self):
        self.weights = np.zeros((len(_STEPS) + 1, 3))
        self.changes = np.zeros((2, 2))
        self.document = np.zeros(2)  # log-odds of a good document: base and gain by share of good lines

    @staticmethod
    def features(codes: np.ndarray) -> np.ndarray:
        bits = codes[:, None] >> np.arange(len(_STEPS)) & 1
        return np.pad(bits, ((0, 0), (1, 0)), constant_values=1).astype(np.float64)

    def marginals(self, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability of being good, and the expected number of changes from label to label.

        ``first`` marks the first line of each document. There, the chain forgets what came before.
        """
        own, before, after = (features @ self.weights).T
        before, after = np.roll(before, 1), np.roll(after, -1)
        before[first], after[np.roll(first, -1)] = 0, 0
        good = 1 / (1 + np.exp(-np.clip(own + before + after, -30, 30)))
        steps = np.exp(np.where(first[:, None, None], 0, self.changes)) * np.stack([1 - good, good], axis=1)[:, None, :]
        longest = int(np.diff(np.flatnonzero(np.append(first, True))).max())
        forward = running_products(steps, longest)[:, 0]
        backward = np.ones_like(forward)
        backward[:-1] = running_products(steps[:0:-1].transpose(0, 2, 1), longest)[::-1].sum(axis=1)
        both = forward * backward
        pairs = forward[:-1, :, None] * steps[1:] * backward[1:, None, :]
        pairs = (pairs / pairs.sum(axis=(1, 2), keepdims=True))[~first[1:]]
        return both[:, 1] / both.sum(axis=1), pairs.sum(axis=0)

    def fit(self, features: np.ndarray, first: np.ndarray, good: np.ndarray, linked: bool, rounds: int = 80) -> None:
        """Climb the log-likelihood of the labels ``good``; without ``linked``, neighbours have no say."""
        follows = ~first[1:]
        seen = np.zeros((2, 2))
        np.add.at(seen, (good[:-1][follows].astype(int), good[1:][follows].astype(int)), 1)
        state = np.concatenate([self.weights.ravel(), self.changes.ravel()])
        speed, size = np.zeros_like(state), np.zeros_like(state)
        for at in range(1, rounds + 1):  # Adam steps over all lines, so each run gives the same model
            probability, expected = self.marginals(features, first)
            missing = good - probability
            has_before, has_after = np.where(first, 0, missing), np.where(np.roll(first, -1), 0, missing)
            slopes = features.T @ np.stack([missing, np.roll(has_before, -1), np.roll(has_after, 1)], axis=1)
            slopes[:, 1:] *= linked
            slope = np.concatenate([slopes.ravel(), (seen - expected).ravel() * linked]) / len(good) - 1e-4 * state
            speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
            state = state + 0.1 * speed / (1 - 0.9**at) / (np.sqrt(size / (1 - 0.99**at)) + 1e-8)
            self.weights, self.changes = state[:-4].reshape(-1, 3), state[-4:].reshape(2, 2)

    def fit_documents(self, share: np.ndarray, good: np.ndarray) -> None:
        """Fit the odds of a good document to its share of good lines, by Newton's method."""
        x = np.stack([np.ones_like(share), share], axis=1)
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ self.document))
            slope = x.T @ (good - p) - 0.1 * self.document
            self.document = self.document + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)

    def score(self, share: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.document[0] - self.document[1] * share))


def good_shares(probability: np.ndarray, length: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The mean probability per document, weighted by length."""
    return np.add.reduceat(probability * length, starts) / np.add.reduceat(length, starts)


def describe(docs: DataFrame) -> DataFrame:
    """``docs`` with its text replaced by ``codes`` and ``lengths`` of its lines."""

    @F.arrow_udf("struct<codes:array<bigint>,lengths:array<bigint>>")
    def lines(texts: pa.Array) -> pa.Array:
        codes, lengths = zip(*(describe_lines(text.as_py()) for text in texts))
        kind = pa.list_(pa.int64())
        return pa.StructArray.from_arrays([pa.array(codes, kind), pa.array(lengths, kind)], ["codes", "lengths"])

    return docs.withColumn("_lines", lines("text")).select(*[c for c in docs.columns if c != "text"], "_lines.*")


def learn_line_model(described: DataFrame, labels: DataFrame) -> LineModel | None:
    """Fit the model on documents whose ``doc_id`` is in ``labels`` with a ``quality`` of 0 or 1.

    A document with several labels counts as bad if one says so. Without any label
    there is no model.
    """
    known = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("_good"))
    fits = F.size("codes").between(1, MOST_LINES)
    drawn = described.where(fits).join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "codes").select("codes", "lengths", "_good").limit(MOST_TEXTS)
    rows = drawn.toArrow()
    sizes = rows["codes"].combine_chunks().value_lengths().to_numpy() if len(rows) else np.array([], int)
    rows = rows.slice(0, int(np.searchsorted(np.cumsum(sizes), MOST_FITTED_LINES, "right")))
    if not len(rows):
        return None
    sizes = sizes[: len(rows)]
    codes, lengths = (rows[name].combine_chunks().flatten().to_numpy() for name in ("codes", "lengths"))
    starts = np.cumsum(sizes) - sizes
    first = np.zeros(len(codes), bool)
    first[starts] = True
    good = rows["_good"].to_numpy().astype(float)
    model, features = LineModel(), LineModel.features(codes)
    lines = np.repeat(good, sizes)
    model.fit(features, first, lines, linked=False)
    alone, _ = model.marginals(features, first)
    model.fit(features, first, np.where(alone > 0.5, 1.0, lines), linked=True)
    model.fit_documents(good_shares(model.marginals(features, first)[0], lengths, starts), good)
    return model


def judge_lines(described: DataFrame, model: LineModel | None) -> DataFrame:
    """Add ``score``, the probability of a good document, and ``good_lines``, one label per line with words.

    A text without words has no lines and scores as if all were good. Without a
    model, each score is 0.5 and each line good.
    """

    @F.arrow_udf("struct<score:double,good_lines:array<boolean>>")
    def judge(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for codes, lengths in batches:
            sizes = codes.value_lengths().to_numpy()
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            starts, shares, good = offsets[:-1][sizes > 0], np.ones(len(sizes)), np.ones(offsets[-1], bool)
            if model and len(starts):
                first = np.zeros(len(good), bool)
                first[starts] = True
                probability, _ = model.marginals(model.features(codes.flatten().to_numpy()), first)
                shares[sizes > 0] = good_shares(probability, lengths.flatten().to_numpy(), starts)
                good = probability >= 0.5
            score = model.score(shares) if model else np.full(len(sizes), 0.5)
            labels = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(good))
            yield pa.StructArray.from_arrays([pa.array(score), labels], ["score", "good_lines"])

    judged = described.withColumn("_judged", judge("codes", "lengths"))
    return judged.select(*[c for c in described.columns if c not in ("codes", "lengths")], "_judged.*")


def score_line_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score each row's ``text`` by its lines, after learning from the documents with ``labels``.

    Returns ``doc_id``, ``score`` (0 to 1, higher for better texts) and ``good_lines``.
    Null and empty texts count as texts without words. Repeated rows get equal
    results, and so do rows with a null ``doc_id``, which no label can name. An
    empty table gives no rows. Other columns are ignored.
    """
    described = stored(describe(docs.select("doc_id", "text")), "lines")
    return judge_lines(described, learn_line_model(described, labels))


def document_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from two thirds of the labelled documents, then score the quality of every document."""
    labels = table(spark, data_dir, "labels").where(~is_held_out())
    scored = score_line_quality(table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
