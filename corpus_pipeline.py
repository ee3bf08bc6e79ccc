"""From raw documents to training tokens, in five stages.

Each stage works on all documents that the one before it kept. Between stages
the documents are written out and read again, so a stage never repeats earlier
work and a lost executor costs only its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.llm.byte_bpe import decode_ids, encode_texts, tokenizer_file
from reviewscope.llm.decontamination import drop_contaminated
from reviewscope.llm.language import keep_known_languages
from reviewscope.llm.near_duplicates import drop_near_duplicates
from reviewscope.llm.secrets import redact_secrets
from reviewscope.llm.tables import stored, table


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or close to no language; null texts go too."""
    return keep_known_languages(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; rows without an id all stay."""
    return drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by a mark, and count the characters of the changed texts anew."""
    hidden = redact_secrets(docs.withColumn("_before", F.length("text")))
    changed = F.length("text") != F.col("_before")
    return hidden.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars"))).drop("_before")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each text as packed 32-bit integers, their number, and the text that they decode to."""
    encoded = encode_texts(docs, tokenizer_file()).drop("text")
    return decode_ids(encoded, tokenizer_file()).select(
        "doc_id",
        "lang",
        "source",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        "ids",
        F.decode("decoded", "UTF-8").alias("text"),
    )


STAGES = [
    ("language", keep_languages),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_benchmark_text),
    ("secrets", hide_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of an input folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
