"""Near-duplicate groups by MinHash bands, odd sketches and exact confirmation.

Two texts are linked if their sets of word shingles overlap by at least a given
percentage of their union. The search runs in steps, each over all texts:

1. Texts with equal shingle sets form one class; its smallest id stands for it.
2. MinHash bands bring classes with a probable link into common buckets.
3. Inside a bucket, odd sketches estimate the overlap. An odd sketch folds a
   set's MinHash samples into a parity bitmap, so the bits in which two of them
   differ count the samples that only one of the sets has.
4. The strongest estimated links of a bucket are confirmed on the full sets and
   joined into groups; then every remaining pair that may link two different
   groups is confirmed as well. Links inside a group would change nothing.

Large buckets are dealt into blocks. The first search compares texts within a
block, and each band deals them anew, so near copies soon form one group. The
second one compares blocks with each other, but never those of one group. The
work on a large group of near copies is thus in proportion to its size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewscope.llm.components import connected_components
from reviewscope.llm.shingles import mixed, shingle_set
from reviewscope.llm.tables import runs, stored, table

#: A pair that overlaps by 80 % shares a bucket with a probability of 0.999998, one by 85 % almost surely.
BANDS, BAND_ROWS = 34, 5
LEAST_PERCENT = 80
#: MinHash samples of a sketch, one per equal part of the hash range, and its bits.
SAMPLES = SKETCH_BITS = 2048
#: Five standard deviations of an estimate for long texts; pairs estimated further below a link are none.
ESTIMATE_MARGIN = 0.06
#: Samples by which a pair's overlap may be underestimated besides, since two shingles may fall into one part.
#: For short texts that is a large share, so nearly all of their pairs are checked on the full sets.
LOST_SAMPLES = 4
#: Members of a bucket's block; a task compares two blocks at a time.
BLOCK_MEMBERS = 1024

_SIGNATURE = "struct<n_shingles:bigint,set_digest:binary,buckets:array<bigint>,samples:int,sketch:binary>"
_DRAW = np.random.RandomState(85)
_FACTORS = _DRAW.randint(0, 1 << 31, BANDS * BAND_ROWS).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _DRAW.randint(0, 1 << 32, BANDS * BAND_ROWS, np.uint64).astype(np.uint32)
_ROW_FACTORS = _DRAW.randint(0, 1 << 62, BAND_ROWS).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_SKETCH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def bucket_keys(shingles: np.ndarray) -> np.ndarray:
    """A key per band of the set's MinHash samples."""
    low, least = shingles.astype(np.uint32), np.full(BANDS * BAND_ROWS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 2048):
        np.minimum(least, (low[at : at + 2048, None] * _FACTORS + _OFFSETS).min(axis=0), out=least)
    rows = least.reshape(BANDS, BAND_ROWS).astype(np.uint64)
    return mixed((rows * _ROW_FACTORS).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def odd_sketch(shingles: np.ndarray) -> tuple[int, bytes]:
    """How many parts of the hash range hold a sample, and the parity bitmap of the samples."""
    parts = shingles >> np.uint64(64 - SAMPLES.bit_length() + 1)
    first = np.flatnonzero(np.concatenate([[True], parts[1:] != parts[:-1]]))  # sorted, so the least of each part
    places = (mixed(shingles[first]) * _SKETCH_FACTOR) >> np.uint64(64 - SKETCH_BITS.bit_length() + 1)
    odd = np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1
    return len(first), np.packbits(odd.astype(np.uint8)).tobytes()


def signatures(texts: pa.Array) -> pa.Array:
    """What the search needs to know of each text."""
    counts, digests, buckets, samples, sketches = [], [], [], [], []
    for text in texts:
        shingles = shingle_set(text.as_py())
        counts.append(len(shingles))
        if len(shingles):
            digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
            buckets.append(bucket_keys(shingles))
            held, sketch = odd_sketch(shingles)
        else:
            digests.append(None)
            buckets.append(None)
            held, sketch = 0, None
        samples.append(held)
        sketches.append(sketch)
    return pa.StructArray.from_arrays(
        [
            pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(buckets, pa.list_(pa.int64())),
            pa.array(samples, pa.int32()), pa.array(sketches, pa.binary()),
        ],
        ["n_shingles", "set_digest", "buckets", "samples", "sketch"],
    )


class Members:
    """Classes of one bucket with their sketches, and estimates of their overlap."""

    def __init__(self, rows: pa.Table, percent: int):
        self.ids = rows["class_id"].to_numpy()
        self.groups = rows["component_id"].to_numpy()
        self.sizes = rows["n_shingles"].to_numpy().astype(float)
        self.samples = rows["samples"].to_numpy().astype(float)
        self.sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint64).reshape(len(rows), -1)
        self.buckets = np.array(rows["buckets"].to_pylist())
        self.bucket = rows["bucket"][0].as_py()
        self.reached = self.reach(self.sizes)
        self.overlap = percent / 100
        self.least = self.overlap - ESTIMATE_MARGIN

    @staticmethod
    def reach(size: np.ndarray) -> np.ndarray:
        """The expected number of hash range parts with a sample, for sets of a size."""
        return SAMPLES * -np.expm1(-size / SAMPLES)

    def estimates(self, one: int, others: np.ndarray | slice = slice(None)) -> np.ndarray:
        """The estimated overlap of a member with each of ``others``; 0 where the sizes alone rule a link out."""
        differing = np.bitwise_count(self.sketches[others] ^ self.sketches[one]).sum(axis=1, dtype=np.int64)
        only_one = -SKETCH_BITS / 2 * np.log(np.maximum(1 - 2 * differing / SKETCH_BITS, 1e-9))
        sizes, samples = self.sizes[others], self.samples[others] + self.samples[one]
        common = (samples - only_one) / 2
        overlap = self.overlap
        for _ in range(2):  # how many parts of the hash range the union reaches depends on the overlap
            union = (sizes + self.sizes[one]) / (1 + overlap)
            reached = self.reach(union) * samples / (self.reached[others] + self.reached[one])
            overlap = np.clip(common / reached, 0, 1)
        possible = np.minimum(sizes, self.sizes[one]) >= self.overlap * np.maximum(sizes, self.sizes[one])
        return np.where(possible, overlap, 0.0)

    def most(self, one: int, others: np.ndarray | slice = slice(None)) -> np.ndarray:
        """The estimates, raised by what short texts may have lost."""
        overlap = self.estimates(one, others)
        union = (self.sizes[others] + self.sizes[one]) / (1 + overlap)
        return np.where(overlap > 0, overlap + LOST_SAMPLES / union, 0.0)

    def strongest(self) -> Iterator[tuple[int, int]]:
        """A spanning forest of the strongest possible links."""
        best, source = np.full(len(self.ids), -1.0), np.zeros(len(self.ids), int)
        reached = np.zeros(len(self.ids), bool)
        for _ in self.ids:
            one = int(np.argmax(np.where(reached, -2.0, best)))
            reached[one] = True
            if best[one] >= self.least:
                yield int(source[one]), one
            found = self.most(one)
            closer = ~reached & (found > best)
            best[closer], source[closer] = found[closer], one

    def between_groups(self) -> Iterator[tuple[int, int]]:
        """Every possible link between members of different groups, left to the first bucket that both share."""
        for one in range(len(self.ids) - 1):
            others = one + 1 + np.flatnonzero(self.groups[one + 1 :] != self.groups[one])
            if len(others):
                possible = others[self.most(one, others) >= self.least]
                first = np.argmax(self.buckets[possible] == self.buckets[one], axis=1)
                for two in possible[self.buckets[one][first] == self.bucket]:
                    yield one, int(two)


def candidate_pairs(members: DataFrame, percent: int, between_groups: bool) -> DataFrame:
    """Pairs ``a`` < ``b`` of classes to confirm, found bucket by bucket from their sketches."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, "place"):
            bucket = Members(rows, percent)
            found = bucket.between_groups() if between_groups else bucket.strongest()
            pairs = np.array([sorted((bucket.ids[one], bucket.ids[two])) for one, two in found], np.int64).reshape(-1, 2)
            if len(pairs):
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    dealt = members.repartition("place").sortWithinPartitions("place")
    return dealt.mapInArrow(compare, "a bigint, b bigint").where("a <> b").distinct()


def crowded_buckets(classes: DataFrame) -> DataFrame:
    """(``bucket``, ``class_id``, ``members``) for every bucket of two or more classes."""
    buckets = classes.select("class_id", F.explode("buckets").alias("bucket"))
    return buckets.join(buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "bucket")


def places_within_buckets(crowded: DataFrame) -> DataFrame:
    """``crowded`` with a ``place`` for each class. Every bucket deals its classes into blocks in its own way."""
    block = F.pmod(F.xxhash64("class_id", "bucket"), F.ceil(F.col("members") / BLOCK_MEMBERS))
    return crowded.select("class_id", "bucket", F.xxhash64("bucket", block).alias("place"))


def places_between_groups(grouped: DataFrame) -> DataFrame:
    """Where classes of different groups meet, from the ``component_id`` of each ``class_id`` in a ``bucket``.

    A group of more than a block has blocks of its own, and the others of a bucket
    share theirs. Each pair of blocks is a place, unless one group fills both.
    """
    rows = F.count(F.lit(1))
    sizes = grouped.groupBy("bucket", "component_id").agg(rows.alias("n")).withColumn("large", F.col("n") > BLOCK_MEMBERS)
    sizes = sizes.withColumn("owner", F.when(F.col("large"), F.col("component_id")).otherwise(0))
    whole = Window.partitionBy("bucket")  # a row per large group, and one for all others
    so_far = whole.orderBy("large", "owner").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    blocks = (
        sizes.groupBy("bucket", "large", "owner")
        .agg(F.ceil(F.sum("n") / BLOCK_MEMBERS).alias("blocks"), rows.alias("groups"))
        .withColumn("next", F.sum("blocks").over(so_far))
        .withColumn("all", F.sum("blocks").over(whole))
        .withColumn("groups", F.sum("groups").over(whole))
        .where("groups > 1")
        .withColumn("first", F.col("next") - F.col("blocks"))
    )

    def numbers(start: Column, end: Column) -> Column:
        return F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array().cast("array<bigint>"))

    none, own = F.lit(0).cast("bigint"), F.col("first") + F.pmod(F.xxhash64("class_id"), F.col("blocks"))
    elsewhere = F.concat(numbers(none, F.col("first")), numbers(F.col("next"), F.col("all")))
    return (
        grouped.join(sizes.join(blocks, ["bucket", "large", "owner"]), ["bucket", "component_id"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.when(F.col("large"), elsewhere).otherwise(numbers(none, F.col("all")))))
        .select("class_id", "component_id", "bucket", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("place"))
    )


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets overlap by ``percent`` of their union or more."""

    @F.arrow_udf("boolean")
    def linked(ones: pa.Array, others: pa.Array) -> pa.Array:
        out = []
        for one, other in zip(ones, others):
            one, other = shingle_set(one.as_py()), shingle_set(other.as_py())
            common = len(np.intersect1d(one, other, assume_unique=True))
            out.append(100 * common >= percent * (len(one) + len(other) - common))
        return pa.array(out, pa.bool_())

    return (
        pairs.join(texts.toDF("a", "text_a"), "a")
        .join(texts.toDF("b", "text_b"), "b")
        .where(linked("text_a", "text_b"))
        .select("a", "b")
    )


def near_duplicate_groups(docs: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """Per row of ``docs`` its ``doc_id``, ``n_shingles``, ``component_id`` and whether it is ``kept``.

    ``component_id`` is the smallest id that the document reaches over links,
    its own included, and the document with that id is kept. ``percent`` is the
    least overlap of a link, 80 or more. Texts without words, null ones too,
    have no links. Rows that share an id count as one document. A row without
    an id is kept only if no document with an id has the same shingles. ``docs``
    needs an integer ``doc_id`` and ``text``; other columns are ignored.
    """
    if not LEAST_PERCENT <= percent <= 100:
        raise ValueError(f"links need an overlap of {LEAST_PERCENT} to 100 %, not {percent}")
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signature = F.arrow_udf(signatures, _SIGNATURE)("text")
    signed = stored(docs.select("doc_id", signature.alias("signature")).select("doc_id", "signature.*"), "signatures")
    same = signed.where("set_digest is not null").groupBy("set_digest")
    payload = ["n_shingles", "samples", "buckets", "sketch"]  # equal within a class
    classes = stored(same.agg(F.min("doc_id").alias("class_id"), *[F.first(c).alias(c) for c in payload]), "classes")

    named = classes.where("class_id is not null")
    crowded = stored(crowded_buckets(named), "buckets")
    texts = stored(docs.join(crowded.select(F.col("class_id").alias("doc_id")).distinct(), "doc_id", "left_semi"), "texts")
    sketches = named.select("class_id", *payload)

    apart = places_within_buckets(crowded).join(sketches, "class_id").withColumn("component_id", F.col("class_id"))
    strong = stored(confirmed(candidate_pairs(apart, percent, between_groups=False), texts, percent), "links")
    groups = connected_components(strong)
    own_group = F.coalesce("component_id", "class_id").alias("component_id")
    grouped = crowded.join(groups.toDF("class_id", "component_id"), "class_id", "left").select("bucket", "class_id", own_group)
    met = places_between_groups(stored(grouped, "groups", crowded)).join(sketches, "class_id")
    others = confirmed(candidate_pairs(met, percent, between_groups=True), texts, percent)
    groups = connected_components(groups.toDF("a", "b").unionByName(others))

    component = F.coalesce("component_id", "class_id", "doc_id")
    return (
        signed.select("doc_id", "n_shingles", "set_digest")
        .join(classes.select("set_digest", "class_id"), "set_digest", "left")
        .join(groups.toDF("class_id", "component_id"), "class_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose five-word shingles overlap by 85 % or more."""
    return near_duplicate_groups(table(spark, data_dir, "documents"), percent=85)


def drop_near_duplicates(docs: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """``docs`` with one document of each group; rows without an id or with a shared id all stay."""
    gone = near_duplicate_groups(docs, percent).where("not kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
