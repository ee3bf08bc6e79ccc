"""Tokens, hashed term counts and TF-IDF features for both text variants.

Each review yields two documents: ``raw`` (the delivered text) and ``clean``
(its cleaned text). Both variants come from the same review row, so they are
stacked with ``inline`` instead of a union of two scans, and every
per-document step (tokenizing, stop words, hashing) is a projection.

The only aggregations are the IDF fits, one per variant: MLlib sums
document frequencies per task and merges the 1,024-wide partial vectors in a
tree, so no row is shuffled. Weights are fitted separately per variant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.feature import HashingTF, IDF, IDFModel, StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewscope.functions.split import split_of
from reviewscope.functions.terms import hashed_counts
from reviewscope.functions.vectors import (
    dense_float_array,
    float_array_to_vector,
    nonzero_entries,
    vector_indices,
    vector_values,
)

VARIANTS = ("raw", "clean")
DEFAULT_NUM_FEATURES = 1024
MIN_TOKEN_LENGTH = 3
# Word characters after lowercasing: the complement of Java's \W.
WORD_PATTERN = r"[a-z0-9_]+"


def tokenize_column(text) -> F.Column:
    """Lowercase, split at every non-word character, drop empty pieces; null gives []."""
    lowered = F.lower(F.coalesce(text, F.lit("")))
    return F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)


def review_documents(reviews_raw: DataFrame, reviews_cleaned: DataFrame) -> DataFrame:
    """Two documents per review: (id, data_type, text_field) for 'raw' and 'clean'.

    ``text_field`` is the raw text for 'raw' and the cleaned text for 'clean',
    with null as ''. The two tables are stacked, so no text is shuffled.
    """
    raw = documents_from_columns(reviews_raw, {"raw": "text"})
    return raw.unionByName(documents_from_columns(reviews_cleaned, {"clean": "clean_text"}))


def documents_from_columns(df: DataFrame, variants: dict[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """Stack one document per variant from text columns of the same row. ``keep`` names more columns."""
    docs = F.array(
        *[
            F.struct(F.lit(name).alias("data_type"), F.coalesce(F.col(col), F.lit("")).alias("text_field"))
            for name, col in variants.items()
        ]
    )
    return df.select("id", *keep, F.inline(docs))


def tokenize(docs: DataFrame, text_col: str = "text_field") -> DataFrame:
    """Word tokens per document, order and repeats kept."""
    return docs.withColumn("tokens", tokenize_column(F.col(text_col)))


def remove_stop_words(
    df: DataFrame,
    input_col: str = "tokens",
    output_col: str = "tokens",
    min_length: int = MIN_TOKEN_LENGTH,
    stop_words: Sequence[str] | None = None,
) -> DataFrame:
    """Drop Spark's default English stop words (case-insensitive), then short tokens.

    Order and repeats of the remaining tokens are kept.
    """
    tmp = f"_{output_col}_nostop"
    remover = StopWordsRemover(inputCol=input_col, outputCol=tmp, caseSensitive=False)
    if stop_words is not None:
        remover.setStopWords(list(stop_words))
    out = remover.transform(df)
    kept = F.filter(F.coalesce(F.col(tmp), F.array().cast("array<string>")), lambda t: F.length(t) >= min_length)
    return out.withColumn(output_col, kept).drop(tmp)


def feature_tokens(docs: DataFrame, text_col: str = "text_field") -> DataFrame:
    """Tokens that feed the hashed term counts."""
    return remove_stop_words(tokenize(docs, text_col))


def hashing_tf(
    df: DataFrame, input_col: str = "tokens", output_col: str = "tf", num_features: int = DEFAULT_NUM_FEATURES
) -> DataFrame:
    """Hashed term counts (MurmurHash3 x86 32-bit, seed 42, modulo ``num_features``)."""
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_features).transform(df)


def term_count_rows(tf: DataFrame, vector_col: str = "tf") -> DataFrame:
    """One row per document and bucket with at least one token."""
    pairs = F.arrays_zip(vector_indices(F.col(vector_col)).alias("bucket"), vector_values(F.col(vector_col)).alias("term_count"))
    return tf.select("id", "data_type", F.inline(pairs)).select(
        "id", "data_type", "bucket", F.col("term_count").cast("bigint").alias("term_count")
    )


def fit_idf(
    tf: DataFrame,
    variants: Sequence[str] = VARIANTS,
    fit_filter: F.Column | None = None,
    input_col: str = "tf",
    output_col: str = "features",
) -> dict[str, IDFModel]:
    """Fit one IDF model per variant (``ln((n + 1) / (df + 1))``), optionally on a subset of rows."""
    models = {}
    for variant in variants:
        rows = tf.where(F.col("data_type") == variant)
        if fit_filter is not None:
            rows = rows.where(fit_filter)
        models[variant] = IDF(inputCol=input_col, outputCol=output_col, minDocFreq=0).fit(rows)
    return models


def apply_idf(tf: DataFrame, models: dict[str, IDFModel]) -> DataFrame:
    """Weight each variant's term counts by that variant's IDF model."""
    parts = [model.transform(tf.where(F.col("data_type") == variant)) for variant, model in models.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def idf_weight_rows(spark: SparkSession, models: dict[str, IDFModel]) -> DataFrame:
    """All buckets of every fitted variant: n_docs, doc_freq and weight.

    A fitted model holds ``num_features`` numbers, a size fixed by a
    parameter, so it is turned into rows on the driver.
    """
    rows = []
    for variant, model in models.items():
        weights = model.idf.toArray().tolist()
        doc_freq = list(model.docFreq)
        for bucket, (w, d) in enumerate(zip(weights, doc_freq)):
            rows.append((variant, bucket, int(model.numDocs), int(d), float(w)))
    return spark.createDataFrame(rows, "data_type string, bucket int, n_docs bigint, doc_freq bigint, weight double")


def feature_counts(text: F.Column, num_features: int = DEFAULT_NUM_FEATURES) -> F.Column:
    """The ``hashing_tf`` of a text's ``feature_tokens``, without making a list of them for each text."""
    return hashed_counts(text, num_features, StopWordsRemover.loadDefaultStopWords("english"), MIN_TOKEN_LENGTH)


def term_counts(documents: DataFrame, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """(id, data_type, tf, text_field): hashed counts of each document's feature tokens.

    Spark still knows how the documents were partitioned, so a join by id need not move the counts.
    """
    return hashing_tf(feature_tokens(documents), num_features=num_features).select("id", "data_type", "tf", "text_field")


def batched_term_counts(documents: DataFrame, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """The rows of ``term_counts`` in less time, for counts that are stored or scored next, not joined."""
    return documents.select("id", "data_type", feature_counts(F.col("text_field"), num_features).alias("tf"), "text_field")


def feature_rows(counts: DataFrame, idf_fit_filter: F.Column | None = None) -> DataFrame:
    """The feature table (id, data_type, features vector, text_field) of ``term_counts`` rows.

    The IDF fits and the transform each read the counts, so give a stored table:
    the fits then scan the counts alone, and no text is kept in memory.
    """
    models = fit_idf(counts, fit_filter=idf_fit_filter)
    return apply_idf(counts, models).select("id", "data_type", "features", "text_field")


class FeatureBuild:
    """TF-IDF vectors of both variants without their text, with fitted IDF models.

    The term counts are persisted once, with nothing but their key, because the
    IDF fits and the transform both read them; call ``release`` when done.
    """

    def __init__(
        self, documents: DataFrame, num_features: int = DEFAULT_NUM_FEATURES, idf_fit_filter: F.Column | None = None
    ):
        self.documents = documents
        self.num_features = num_features
        self.tf = term_counts(documents, num_features).drop("text_field").persist(StorageLevel.MEMORY_AND_DISK)
        self.idf_models = fit_idf(self.tf, fit_filter=idf_fit_filter)

    def vectors(self) -> DataFrame:
        """(id, data_type, features vector), from the persisted counts."""
        return apply_idf(self.tf, self.idf_models).select("id", "data_type", "features")

    def release(self) -> None:
        self.tf.unpersist()


def train_only_idf_filter(seed: int = 42, test_percent: int = 20) -> F.Column:
    """Row filter that fits IDF on training reviews only."""
    return split_of(F.col("id"), seed, test_percent) == "train"


def sparse_view(features: DataFrame, vector_col: str = "features") -> DataFrame:
    """Show a vector column as (indices, values) arrays, other columns kept."""
    v = F.col(vector_col)
    others = [c for c in features.columns if c != vector_col]
    return features.select(*others, vector_indices(v).alias("indices"), vector_values(v).alias("values"))


def feature_export(features: DataFrame) -> DataFrame:
    """Dense single-precision lists of the feature vectors; null stays null."""
    return features.select("id", "data_type", dense_float_array(F.col("features")).alias("features"))


def feature_import(exported: DataFrame, data_type: str = "clean") -> DataFrame:
    """One variant of exported float lists back as vectors, with their nonzero positions.

    ``features`` is the vector ready for fitting; ``indices`` and ``values``
    are its nonzero entries (the floats widened to double).
    """
    rows = exported.where(F.col("data_type") == data_type)
    entries = nonzero_entries(F.col("features"))
    return rows.select(
        "id",
        float_array_to_vector(F.col("features")).alias("vector"),
        entries.getField("indices").alias("indices"),
        entries.getField("values").alias("values"),
    )


def token_variant_diff(reviews_raw: DataFrame, reviews_cleaned: DataFrame) -> DataFrame:
    """Reviews whose raw and clean feature tokens differ, as ordered lists with repeats.

    The two texts of a review are joined by its id.
    """
    joined = reviews_raw.select("id", "text").join(reviews_cleaned.select("id", "clean_text"), "id")
    raw = remove_stop_words(joined.withColumn("rt", tokenize_column(F.col("text"))), "rt", "raw_tokens")
    both = remove_stop_words(raw.withColumn("ct", tokenize_column(F.col("clean_text"))), "ct", "clean_tokens")
    return both.where(F.col("raw_tokens") != F.col("clean_tokens")).select("id", "raw_tokens", "clean_tokens")


def token_buckets(tokens: DataFrame, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """The bucket of each (data_type, token) by the same hashing as the term counts."""
    single = tokens.withColumn("_one", F.array("token"))
    hashed = HashingTF(inputCol="_one", outputCol="_v", numFeatures=num_features).transform(single)
    return hashed.select("data_type", "token", F.element_at(vector_indices(F.col("_v")), 1).alias("bucket"))


def hash_bucket_collisions(tokens: DataFrame, doc_freq: DataFrame, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """Buckets that merge two or more distinct tokens, per variant.

    ``tokens`` holds (data_type, tokens) documents; ``doc_freq`` holds
    (data_type, bucket, doc_freq). A document has a bucket exactly when it
    holds one of the bucket's tokens, so the bucket's document frequency is
    the number of reviews with at least one colliding token.
    """
    distinct = tokens.select("data_type", F.explode("tokens").alias("token")).distinct()
    buckets = token_buckets(distinct, num_features)
    grouped = buckets.groupBy("data_type", "bucket").agg(
        F.count(F.lit(1)).alias("n_tokens"), F.array_sort(F.collect_list("token")).alias("tokens")
    )
    collided = grouped.where(F.col("n_tokens") >= 2)
    return collided.join(doc_freq.select("data_type", "bucket", F.col("doc_freq").alias("n_docs")), ["data_type", "bucket"]).select(
        "data_type", "bucket", "n_tokens", "tokens", "n_docs"
    )


def approx_vocabulary_size(tokens: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct tokens per variant (HyperLogLog++), with exact review counts."""
    per_doc = tokens.groupBy("data_type").agg(F.count(F.lit(1)).alias("n_reviews"))
    approx = (
        tokens.select("data_type", F.explode("tokens").alias("token"))
        .groupBy("data_type")
        .agg(F.approx_count_distinct("token", rsd).cast("double").alias("approx_distinct_tokens"))
    )
    return per_doc.join(approx, "data_type", "left").select(
        "data_type", F.coalesce("approx_distinct_tokens", F.lit(0.0)).alias("approx_distinct_tokens"), "n_reviews"
    )


def sentiment_tokens(tokens: DataFrame, reviews_labels: DataFrame, k: int = 20, salt_buckets: int = 64) -> DataFrame:
    """Per variant, the ``k`` feature tokens most tied to positive and to negative reviews.

    A token's strength is the smoothed log-odds of appearing in a positive
    rather than a negative review, by document frequency:
    ``ln((pos_docs + 1) / (n_pos + 2)) - ln((neg_docs + 1) / (n_neg + 2))``,
    taken as is for ``positive`` and negated for ``negative``. Ties go to the
    token first by code point.

    Counting is one grouped aggregate per (variant, token). The top ``k`` is
    taken in two stages: within ``salt_buckets`` hash buckets of tokens, then
    over the ``salt_buckets * k`` survivors. Every global top-``k`` token is
    in its bucket's top ``k``, so the result is exact, and no task ranks more
    than one bucket's share of the vocabulary.
    """
    label = F.col("label")
    docs = tokens.select("id", "data_type", "tokens").join(
        reviews_labels.select("id", F.col("rating_label").alias("label")), "id"
    )
    totals = docs.groupBy("data_type").agg(
        F.count_if(label == 1).alias("n_pos"), F.count_if(label == 0).alias("n_neg")
    )
    per_token = (
        docs.select("data_type", "label", F.explode(F.array_distinct("tokens")).alias("token"))
        .groupBy("data_type", "token")
        .agg(F.count_if(label == 1).alias("pos_docs"), F.count_if(label == 0).alias("neg_docs"))
    )
    log_odds = F.log((F.col("pos_docs") + 1) / (F.col("n_pos") + 2)) - F.log(
        (F.col("neg_docs") + 1) / (F.col("n_neg") + 2)
    )
    scored = per_token.join(totals, "data_type").withColumn("log_odds", log_odds)
    sides = F.array(
        F.struct(F.lit("positive").alias("direction"), F.col("log_odds").alias("strength")),
        F.struct(F.lit("negative").alias("direction"), (-F.col("log_odds")).alias("strength")),
    )
    ranked = scored.select("data_type", "token", "pos_docs", "neg_docs", "log_odds", F.inline(sides))
    order = [F.col("strength").desc(), F.col("token").asc()]
    salt = F.pmod(F.xxhash64("token"), F.lit(salt_buckets))
    in_bucket = Window.partitionBy("data_type", "direction", "_salt").orderBy(*order)
    candidates = (
        ranked.withColumn("_salt", salt)
        .withColumn("_r", F.row_number().over(in_bucket))
        .where(F.col("_r") <= k)
        .drop("_salt", "_r")
    )
    overall = Window.partitionBy("data_type", "direction").orderBy(*order)
    return (
        candidates.withColumn("rank", F.row_number().over(overall))
        .where(F.col("rank") <= k)
        .select("data_type", "direction", "rank", "token", "pos_docs", "neg_docs", "log_odds")
    )
