"""Word sequences of any length that recur in negative reviews.

A phrase can only be frequent if all its parts are. Frequent phrases of one, two,
four and so on words are known by a number. Every phrase of up to twice that
length is then the pair of two such parts that overlap or touch, so a pass over
the reviews counts all of those lengths at once, and few passes reach any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.session import materialize

LEAST_SHARE = 0.01
_FACTORS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def pair_keys(ones: np.ndarray, others: np.ndarray) -> np.ndarray:
    """A number for each ordered pair."""
    mixed = (ones * _FACTORS[0] ^ ones >> np.uint64(32)) + others
    mixed = (mixed ^ mixed >> np.uint64(32)) * _FACTORS[1]
    return mixed ^ mixed >> np.uint64(29)


def count_phrases(reviews: DataFrame, frequent: list[np.ndarray]) -> DataFrame:
    """How many negative and positive reviews hold each phrase of more than w and up to 2 w words.

    w is 2 to the power of the number of ``frequent`` sets; these have the keys
    of phrases of 2, 4, ... w words that may be part of a frequent one. A phrase has
    its ``length`` and ``key``, the keys of the phrases without its last and without
    its first word, and a place where it occurs.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["words"].value_lengths().to_numpy()
            keys = batch["words"].flatten().to_numpy().view(np.uint64)
            review, ends = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes)
            start = np.arange(len(keys)) - np.repeat(ends - sizes, sizes)
            left = np.repeat(sizes, sizes) - start
            width, at = 1, np.arange(len(keys))
            possible = np.ones(len(keys), bool)
            for known in frequent:
                at = at[left[at] >= 2 * width]
                at = at[possible[at] & possible[at + width]]
                longer = pair_keys(keys[at], keys[at + width])
                at, longer = at[found := np.isin(longer, known)], longer[found]
                keys, possible = np.zeros_like(keys), np.zeros_like(possible)
                keys[at], possible[at] = longer, True
                width *= 2
            shorter = keys
            for length in range(width + 1, 2 * width + 1):
                at = at[left[at] >= length]
                at = at[possible[at + length - width]]
                if not len(at):
                    break
                own = np.zeros_like(keys)
                own[at] = pair_keys(keys[at], keys[at + length - width])
                rows = pd.DataFrame({"review": review[at], "key": own[at].view(np.int64), "at": at})
                rows = rows.drop_duplicates(["review", "key"])
                of, place = pa.array(rows["review"]), rows["at"].to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(rows), length, np.int32)),
                        pa.array(rows["key"]),
                        pa.array(shorter[place].view(np.int64)),
                        pa.array(shorter[place + 1].view(np.int64)),
                        batch["negative"].take(of),
                        batch["id"].take(of),
                        pa.array(start[place].astype(np.int32)),
                    ],
                    ["length", "key", "without_last", "without_first", "negative", "id", "start"],
                )
                shorter = own

    kind = "length int, key bigint, without_last bigint, without_first bigint, negative boolean, id bigint, start int"
    parts = ("without_last", "without_first")
    return (
        reviews.select("id", "negative", "words")
        .mapInArrow(find, kind)
        .groupBy("length", "key")
        .agg(
            F.count_if("negative").alias("n_negative"),
            F.count_if(~F.col("negative")).alias("n_positive"),
            *[F.any_value(part).alias(part) for part in parts],
            F.min(F.struct("id", "start")).alias("place"),
        )
    )


def frequent_phrases(cleaned: DataFrame, labels: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Phrases of two or more words in at least ``least_share`` of all negative reviews.

    ``n_negative`` and ``n_positive`` count the reviews of each kind that hold the
    phrase. A phrase is left out if one a word longer has it as a part and is in
    as many negative reviews.
    """
    words = F.split("clean_text", " ")
    reviews = materialize(
        cleaned.select("id", F.coalesce("clean_text", F.lit("")).alias("clean_text"))
        .join(labels.select("id", (F.col("rating_label") == 0).alias("negative")), "id")
        .select("id", "negative", "clean_text", F.transform(words, lambda word: F.xxhash64(word)).alias("words"))
    )
    least = max(1, least_share * reviews.where("negative").count())
    levels, frequent = [], []
    while True:
        counted = materialize(count_phrases(reviews, frequent).where(F.col("n_negative") >= least - 1e-6))
        levels.append(counted)
        # At most 1 / least_share phrases of one length for each word of an average negative review.
        longest = counted.where(F.col("length") == 2 ** len(levels)).select("key").toPandas()["key"]
        if not len(longest):
            break
        frequent.append(np.sort(longest.to_numpy(np.int64).view(np.uint64)))
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.unionByName(level)
    parts = F.explode(F.array("without_last", "without_first"))
    covered = phrases.select((F.col("length") - 1).alias("length"), parts.alias("key"), "n_negative").distinct()
    listed = phrases.join(covered, ["length", "key", "n_negative"], "left_anti").withColumn("id", F.col("place.id"))
    phrase = F.array_join(F.slice(words, F.col("place.start") + 1, F.col("length")), " ")
    return listed.join(reviews.select("id", "clean_text"), "id").select(
        phrase.alias("phrase"), F.col("length").alias("n_words"), "n_negative", "n_positive"
    )
