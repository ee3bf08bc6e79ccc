"""Language identification with hyperdimensional letter n-gram profiles.

Each letter has a fixed random vector of +1 and -1. A trigram binds three
letters: their vectors, shifted by their place, are multiplied element by
element. A text's profile bundles (sums) its trigram vectors, a language's
prototype bundles those of all its training texts, and a text gets the
language whose prototype is closest by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.llm.tables import table

DIMENSIONS = 1024
#: a to z, then other letters folded into the rest; 0 is anything between words.
LETTERS = 64
UNDETERMINED = "und"

_PREDICTION_TYPE = "struct<lang_pred:string,score:double>"


class TrigramVectors:
    """Counts a text's letter trigrams and bundles their vectors."""

    def __init__(self, dimensions: int = DIMENSIONS):
        signs = np.random.RandomState(20_240_101).randint(0, 2, (LETTERS, dimensions))
        letters = (2 * signs - 1).astype(np.int8)
        self.places = [np.roll(letters, shift, axis=1) for shift in (2, 1, 0)]
        self.codes = np.zeros(0x110000, np.uint8)
        for point in range(0x110000):
            if chr(point).isalpha():
                self.codes[point] = point - 96 if 97 <= point <= 122 else 27 + point % (LETTERS - 27)

    def trigrams(self, text: str | None) -> np.ndarray:
        """The trigram number at each place of the lower-cased text; empty without letters."""
        points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4")
        codes = np.concatenate([[0], self.codes[points], [0]]).astype(np.int32)
        codes = codes[np.concatenate([[True], (codes[1:] > 0) | (codes[:-1] > 0)])]  # one gap between words
        if len(codes) < 3:
            return codes[:0]
        return codes[:-2] << 12 | codes[1:-1] << 6 | codes[2:]

    def bundle(self, trigrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        total = np.zeros(self.places[0].shape[1])
        for at in range(0, len(trigrams), 4096):
            part = trigrams[at : at + 4096]
            first, second, third = (place[part >> shift & 63] for place, shift in zip(self.places, (12, 6, 0)))
            total += counts[at : at + 4096].astype(np.float32) @ (first * second * third).astype(np.float32)
        return total


def learn_prototypes(labelled: DataFrame, dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """One prototype per ``lang`` of ``labelled``, from all of its texts; rows without either are left out.

    Tasks add up trigram counts and return one vector per language each; the
    sums reach the driver as one number per language and dimension.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, counts = TrigramVectors(dimensions), {}
        for batch in batches:
            for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
                if lang not in counts:
                    counts[lang] = np.zeros(LETTERS**3, np.int64)
                np.add.at(counts[lang], vectors.trigrams(text), 1)
        for lang, count in counts.items():
            seen = np.flatnonzero(count)
            # whole numbers, so the order of adding makes no difference
            total = np.rint(vectors.bundle(seen, count[seen])).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"lang": [lang], "vector": [total]})

    rows = (
        labelled.where("lang is not null and text is not null")
        .select("lang", "text")
        .mapInArrow(bundle, "lang string, vector array<bigint>")
        .select("lang", F.posexplode("vector"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("value"))
        .collect()
    )
    prototypes = {row["lang"]: np.zeros(dimensions) for row in rows}
    for row in rows:
        prototypes[row["lang"]][row["pos"]] = row["value"]
    return {lang: vector / np.linalg.norm(vector) for lang, vector in sorted(prototypes.items()) if vector.any()}


def language_of(docs: DataFrame, text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """A struct of ``lang_pred`` and ``score``, the cosine with the closest prototype, at least 0.

    A text that is null or has no letter is undetermined and scores 0, as are all
    texts when there are no prototypes. Equal cosines go to the language that
    sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(prototypes)

    @F.arrow_udf(_PREDICTION_TYPE)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        langs = list(shared.value)
        known = np.array([shared.value[lang] for lang in langs])
        vectors = TrigramVectors(known.shape[1]) if langs else None
        for texts in batches:
            names, scores = [], []
            for item in texts:
                trigrams = vectors.trigrams(item.as_py()) if vectors else ()
                if not len(trigrams):
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                profile = vectors.bundle(*np.unique(trigrams, return_counts=True))
                cosines = known @ profile / max(np.linalg.norm(profile), 1e-9)
                best = int(np.argmax(cosines))
                names.append(langs[best])
                scores.append(min(1.0, max(0.0, float(cosines[best]))))
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return predict(text)


def is_held_out() -> Column:
    """A third of the documents, by a checksum of ``doc_id``, from which nothing is learned; a null id counts as learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from two thirds of the labelled documents, then predict the language of every document."""
    docs = table(spark, data_dir, "documents")
    prototypes = learn_prototypes(docs.where(~is_held_out()))
    texts = docs.select("doc_id", "text")
    return (
        texts.select("doc_id", is_held_out().alias("held_out"), language_of(texts, F.col("text"), prototypes).alias("found"))
        .select("doc_id", "held_out", "found.lang_pred", "found.score")
    )


def keep_known_languages(docs: DataFrame, least_score: float = 0.03, long_score: float = 0.18) -> DataFrame:
    """Documents with letters that are near enough to a language, with their own columns.

    Null and letterless texts go. Unrelated vectors of 1,024 dimensions have a
    cosine of about ``least_score`` by chance, which is all that a word or two can
    be held to. Longer texts must come closer, up to ``long_score``: random
    letters stay below it, however many there are. Prototypes are learned from the
    documents' own labels. Without any label, every text with letters stays.
    """
    prototypes = learn_prototypes(docs)
    if not prototypes:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_language", language_of(docs, F.col("text"), prototypes))
    length = F.length("text")
    needed = least_score + (long_score - least_score) * length / (length + 200)
    kept = (F.col("_language.lang_pred") != UNDETERMINED) & (F.col("_language.score") >= needed)
    return found.where(kept).select(*docs.columns)
