"""Quality rules whose thresholds adapt to each language and source.

Every text is measured by a few ratios. Mergeable quantile sketches describe
how each ratio is distributed within a language and source, and a text fails a
rule if it lies far outside the bulk of its own kind. The fewer texts a source
has in a language, the more the merged sketches of the whole language count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.llm.tables import stored, table

_SPACES = " \t\n\x0b\f\r"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Texts of a language and source whose own distribution counts as much as the whole language's.
EVEN_TEXTS = 100


@dataclass(frozen=True)
class AdaptiveRule:
    """A ratio, and the spread between quartiles that is assumed at least.

    A text fails if the ratio lies more than ``reach`` spreads above the upper
    quartile, or below the lower one where ``both_sides`` says so.
    """

    name: str
    ratio: str
    least_spread: float
    both_sides: bool = False
    reach: float = 3.0


RULES = (
    AdaptiveRule("word_length", "word_chars / n_words", 0.5, both_sides=True),
    AdaptiveRule("symbols", "n_symbols / n_words", 0.05),
    AdaptiveRule("repeated_lines", "n_dup_lines / n_lines", 0.15),
    AdaptiveRule("repeated_words", "n_repeat_words / n_words", 0.1),
)


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` but the text, with counts of what the text holds.

    ``n_words`` and ``word_chars`` count words (runs of anything but ASCII white
    space) and their characters, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_lines`` the lines with a word, ``n_dup_lines`` those equal to an earlier
    one, and ``n_repeat_words`` the words inside three-word windows that occur
    twice or more. A null text has none of them. Columns of these names are
    replaced.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    others = [c for c in docs.columns if c not in (text_col, *counts)]
    text = F.coalesce(F.col(text_col), F.lit(""))
    inner = F.btrim(text, F.lit(_SPACES))
    parts = docs.select(
        *others,
        F.when(inner != "", F.split(inner, "[ \\t-\\r]+")).otherwise(F.array().cast("array<string>")).alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACES)) != "").alias("_lines"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
    )
    # each three-word window as a hash; the two windows that reach over the end are cut off
    words, count = F.col("_words"), F.size("_words")
    windows = F.transform(F.arrays_zip(words, F.slice(words, 2, count), F.slice(words, 3, count)), lambda w: F.xxhash64(w))
    parts = parts.withColumn("_windows", F.slice(windows, 1, F.greatest(count - 2, F.lit(0))))
    # only where a window repeats: windows in order of hash and place, so that equal ones are neighbours
    windows, count = F.col("_windows"), F.size("_windows")
    placed = F.arrays_zip(windows.alias("hash"), F.sequence(F.lit(0), count - 1).alias("place"))
    parts = parts.withColumn("_sorted", F.when(F.size(F.array_distinct(windows)) < count, F.sort_array(placed)))
    none = F.array().cast("array<int>")
    repeated = F.flatten(
        F.zip_with(
            F.slice("_sorted", 1, F.size("_sorted") - 1),
            F.slice("_sorted", 2, F.size("_sorted") - 1),
            lambda one, other: F.when(one["hash"] == other["hash"], F.array(one["place"], other["place"])).otherwise(none),
        )
    )
    covered = F.flatten(F.transform(F.array_distinct(repeated), lambda place: F.array(place, place + 1, place + 2)))
    return parts.select(
        *others,
        F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        "n_symbols",
        F.size("_lines").cast("bigint").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.when(F.col("_sorted").isNull(), F.lit(0)).otherwise(F.size(F.array_distinct(covered))).cast("bigint").alias("n_repeat_words"),
    )


def learn_thresholds(measures: DataFrame, rules: tuple[AdaptiveRule, ...] = RULES, even_texts: int = EVEN_TEXTS) -> DataFrame:
    """``<rule>_low`` and ``<rule>_high`` for each ``lang`` and ``source`` of the measured texts with words.

    Quartiles are means of the source's and the language's own, weighted by the
    number of texts and ``even_texts``, so no single text moves them far.
    """
    sketches = (
        measures.where("n_words > 0")
        .groupBy("lang", "source")
        .agg(F.count(F.lit(1)).alias("texts"), *[F.kll_sketch_agg_double(F.expr(r.ratio)).alias(r.name) for r in rules])
    )
    sketches = stored(sketches, "sketches")
    whole = sketches.groupBy(F.col("lang").alias("whole_lang")).agg(
        *[F.kll_merge_agg_double(r.name).alias(f"whole_{r.name}") for r in rules]
    )
    joined = sketches.join(whole, F.col("lang").eqNullSafe(F.col("whole_lang")))
    bounds, own = [], F.col("texts") / (F.col("texts") + even_texts)
    for rule in rules:
        quantile = lambda name, rank: F.kll_sketch_get_quantile_double(name, F.lit(rank))
        lower, upper = (own * quantile(rule.name, rank) + (1 - own) * quantile(f"whole_{rule.name}", rank) for rank in (0.25, 0.75))
        reach = rule.reach * F.greatest(upper - lower, F.lit(rule.least_spread))
        bounds.append((lower - reach if rule.both_sides else F.lit(float("-inf"))).alias(f"{rule.name}_low"))
        bounds.append((upper + reach).alias(f"{rule.name}_high"))
    return joined.select("lang", "source", *bounds)


def judge_quality(docs: DataFrame, rules: tuple[AdaptiveRule, ...] = RULES) -> DataFrame:
    """Measure all texts, learn the thresholds from them and add ``base_failed``, ``failed_rules`` and ``kept``.

    Base rules come first: a text needs 50 words, and at most half of them may
    lie in repeated windows. ``docs`` needs ``lang`` and ``source``; nulls there
    form a kind of their own. The text itself is left out. Columns named like a
    result are replaced. Repeated rows are judged alike, and each counts.
    """
    measures = stored(text_measures(docs.drop("base_failed", "failed_rules", "kept")), "measures")
    thresholds = stored(learn_thresholds(measures, rules), "thresholds")
    bounds = F.struct(*thresholds.columns[2:]).alias("_bounds")
    thresholds = thresholds.select(F.struct("lang", "source").alias("_kind"), bounds)
    same_kind = F.struct("lang", "source").eqNullSafe(F.col("_kind"))
    fails = [
        F.when((F.expr(r.ratio) < F.col(f"_bounds.{r.name}_low")) | (F.expr(r.ratio) > F.col(f"_bounds.{r.name}_high")), r.name)
        for r in rules
    ]
    base_failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    failed = F.when(F.col("n_words") > 0, F.array_compact(F.array(*fails))).otherwise(F.array().cast("array<string>"))
    return (
        measures.join(thresholds, same_kind, "left")
        .select(*measures.columns, base_failed.alias("base_failed"), failed.alias("failed_rules"))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure and judge every document against its own language and source."""
    docs = table(spark, data_dir, "documents").select("doc_id", "lang", "source", "text")
    return judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
