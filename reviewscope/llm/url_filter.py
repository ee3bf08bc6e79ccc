"""URL filtering by host and path rules, and by a classifier where no rule fits.

The classifier is a logistic regression on hashed character trigrams of the
host and of the path, fitted on a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASHED_TRIGRAMS = 1 << 16
#: Up to so many rules become part of the query; longer lists are joined.
MOST_RULES = 1000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """``allow`` or ``block`` a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def _by_length(rules: Sequence[UrlRule]) -> list[UrlRule]:
    return sorted(rules, key=lambda r: (-len(r.name), r.name))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule], field: str) -> Column:
    """The ``name`` or ``verdict`` of the longest rule that fits, null if none does."""
    fitting = [
        F.when(
            ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path),
            F.lit(getattr(rule, field)),
        )
        for rule in _by_length(rules)
    ]
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def with_rules(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``rule`` and ``rule_verdict`` of the longest rule that fits the columns ``host`` and ``path``, null if none does."""
    if len(rules) <= MOST_RULES:
        host, path = F.col("host"), F.col("path")
        return urls.select(
            "*",
            matching_rule(host, path, rules, "name").alias("rule"),
            matching_rule(host, path, rules, "verdict").alias("rule_verdict"),
        )
    listed = urls.sparkSession.createDataFrame(
        [(place, r.host, r.path, r.name, r.verdict) for place, r in enumerate(_by_length(rules))],
        "place bigint, domain string, start string, rule string, rule_verdict string",
    )
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    best = (
        urls.select("host", "path").distinct()
        .select("host", "path", F.explode(domains).alias("domain"))
        .join(listed, "domain")
        .where(F.col("path").startswith(F.col("start")))
        .groupBy("host", "path")
        .agg(F.min(F.struct("place", "rule", "rule_verdict")).alias("best"))
        .select("host", "path", "best.rule", "best.rule_verdict")
    )
    return urls.join(best, ["host", "path"], "left")


def _trigrams(part: Column, mark: str) -> Column:
    """All overlapping trigrams of ``part`` between two end marks, each told apart by ``mark``."""
    grams = F.regexp_extract_all(F.concat(F.lit("^"), part, F.lit("$")), F.lit("(?s)(?=(.{3}))"), F.lit(1))
    return F.transform(grams, lambda gram: F.concat(F.lit(mark), gram))


def url_features(urls: DataFrame) -> DataFrame:
    """Add ``_features``, the hashed trigram vector of the columns ``host`` and ``path``."""
    grams = F.concat(_trigrams(F.col("host"), "host "), _trigrams(F.col("path"), "path "))
    hashing = HashingTF(numFeatures=HASHED_TRIGRAMS, binary=True, inputCol="_trigrams", outputCol="_features")
    return hashing.transform(urls.withColumn("_trigrams", grams)).drop("_trigrams")


def fit_url_classifier(labelled: DataFrame, regularisation: float = 0.01) -> LogisticRegressionModel:
    """Fit on a small table of ``url`` and ``verdict`` (``allow`` or ``block``); other rows are left out."""
    known = labelled.where("verdict in ('allow', 'block')").select(
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        (F.col("verdict") == "block").cast("double").alias("label"),
    )
    regression = LogisticRegression(featuresCol="_features", regParam=regularisation, maxIter=50)
    return regression.fit(url_features(known).coalesce(1))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], classifier: LogisticRegressionModel) -> DataFrame:
    """Per page its ``host``, ``path``, the ``rule`` that fits it best, the ``verdict`` and ``block_score``.

    ``block_score`` is the classifier's probability, which decides where no rule
    fits, from one half on. A null or relative URL has an empty host and path
    and is judged by the classifier. Only ``page_id`` and ``url`` are used;
    repeated rows are judged alike.
    """
    from pyspark.ml.functions import vector_to_array

    parts = pages.select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")
    )
    scored = with_rules(classifier.transform(url_features(parts)), rules)
    score = vector_to_array("probability")[1]
    return scored.select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("rule_verdict", F.when(score >= 0.5, "block").otherwise("allow")).alias("verdict"),
        score.alias("block_score"),
    )
