"""Secret scanning with a trigram index over a set of regular expressions.

Each rule's pattern is turned into a Boolean query of trigrams that every match
must contain: any of several sets, all trigrams of a set. An inverted index maps
the trigrams that the rules ask for to the documents that hold them. Only
documents whose postings satisfy a rule's query are searched with its pattern.
Rules without mandatory trigrams search every text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from re import _constants as sre  # the syntax tree of the standard library's own parser
from re import _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.llm.tables import table

#: Alternatives of a pattern that are followed apart; a pattern with more scans fully.
MOST_ALTERNATIVES = 64
#: Matches that are handled in one go.
BLOCK_ITEMS = 256

_FOUND = "array<struct<start:int,rank:int,kind:string,end:int>>"


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least_chars`` or more.

    Patterns must mean the same in Python and in Java.
    """

    kind: str
    pattern: str
    least_chars: int = 1
    group: int = 0


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least_chars=6,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("github", r"(ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,255}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,250}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    SecretRule("private_key", r"-----BEGIN (RSA |EC |OPENSSH |DSA )?PRIVATE KEY-----"),
)
#: The kinds whose number and digest are reported apart.
BASE_KINDS = ("assign", "access", "hex")


def mandatory_trigrams(pattern: str) -> list[frozenset[str]] | None:
    """Sets of lower-cased trigrams, of which every match contains one set whole; None if there is no such query."""

    # an alternative is what its matches contain: texts with gaps between them, the last of which may still grow
    def grown(alternatives: list[tuple[str, ...]], nodes) -> list[tuple[str, ...]]:
        for kind, value in nodes:
            if len(alternatives) > MOST_ALTERNATIVES:
                raise OverflowError
            if kind is sre.LITERAL:
                alternatives = [(*done, last + chr(value).lower()) for *done, last in alternatives]
            elif kind is sre.SUBPATTERN:
                alternatives = grown(alternatives, value[3])
            elif kind is sre.BRANCH:
                alternatives = [new for branch in value[1] for new in grown(alternatives, branch)]
            elif kind in (sre.MAX_REPEAT, sre.MIN_REPEAT):
                least, most, repeated = value
                once = grown(alternatives, repeated) if least or most == 1 else alternatives
                if (least, most) == (0, 1):
                    alternatives = [*alternatives, *once]
                elif (least, most) == (1, 1):
                    alternatives = once
                else:
                    alternatives = [(*texts, "") for texts in once]
            elif kind is not sre.AT:  # anything else may stand for many characters
                alternatives = [(*texts, "") for texts in alternatives]
        return alternatives

    try:
        alternatives = grown([("",)], parser.parse(pattern))
    except OverflowError:
        return None
    sets = {frozenset(text[i : i + 3] for text in texts for i in range(len(text) - 2)) for texts in alternatives}
    return sorted(sets, key=sorted) if all(sets) else None


def trigram_index(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """Postings (``trigram``, ``doc_id``) of the given trigrams in the lower-cased texts."""
    found = F.array(*[F.when(F.col("_lowered").contains(t), F.lit(t)) for t in sorted(trigrams)])
    lowered = docs.where("text is not null").select("doc_id", F.lower("text").alias("_lowered"))
    return lowered.select("doc_id", F.explode(F.array_compact(found)).alias("trigram")).distinct()


def rule_candidates(postings: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """``doc_id`` and the ``kinds`` whose trigram query its postings satisfy."""
    terms = [(kind, n, len(trigrams), t) for kind, sets in queries.items() for n, trigrams in enumerate(sets) for t in trigrams]
    by_trigram: dict[str, list[Column]] = {}
    for kind, n, size, trigram in terms:
        term = F.struct(F.lit(kind).alias("kind"), F.lit(n).alias("part"), F.lit(size).alias("size"))
        by_trigram.setdefault(trigram, []).append(term)
    wanted = F.create_map(*[x for t, found in by_trigram.items() for x in (F.lit(t), F.array(*found))])
    return (
        postings.select("doc_id", F.explode(wanted[F.col("trigram")]).alias("term"))
        .groupBy("doc_id", "term")
        .agg(F.count(F.lit(1)).alias("held"))
        .where("held = term.size")
        .groupBy("doc_id")
        .agg(F.collect_set("term.kind").alias("kinds"))
    )


def blocks_of(items: Column) -> Column:
    """``items`` as short arrays, one after the other."""
    last = F.greatest(F.floor((F.size(items) - 1) / BLOCK_ITEMS), F.lit(0))
    return F.transform(F.sequence(F.lit(0).cast("bigint"), last), lambda n: F.slice(items, n * BLOCK_ITEMS + 1, BLOCK_ITEMS))


def collected(items: Column, add: Callable[[Column, Column], Column], kind: str) -> Column:
    """The array ``out`` of the state after ``add`` took one item after the other; ``at`` starts at 0.

    Appending to an array copies it. So each block of items starts an array of
    its own, and the time grows with the number of items, not with its square.
    """
    empty = F.array().cast(kind).alias("out")
    go_on = lambda done: F.struct(F.element_at(done, -1)["at"].alias("at"), empty)
    first = F.array(F.struct(F.lit(0).alias("at"), empty))
    states = F.aggregate(blocks_of(items), first, lambda done, block: F.concat(done, F.array(F.aggregate(block, go_on(done), add))))
    return F.flatten(F.transform(states, lambda state: state["out"]))


def matches(text: Column, rule: SecretRule, rank: int) -> Column:
    """A rule's matches from left to right as structs of ``start``, ``rank``, ``kind`` and ``end``, in code points."""
    pattern = F.lit(rule.pattern)
    lengths = lambda parts, name: F.transform(parts, lambda part: F.length(part)).alias(name)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    judged = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else whole
    parts = F.arrays_zip(lengths(F.split(text, rule.pattern), "before"), lengths(whole, "whole"), lengths(judged, "judged"))

    def add(state: Column, part: Column) -> Column:
        begin = state["at"] + part["before"]
        end = begin + part["whole"]
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        spans = F.when(part["judged"] >= rule.least_chars, F.concat(state["out"], F.array(span))).otherwise(state["out"])
        return F.struct(end.alias("at"), spans.alias("out"))

    return collected(F.filter(parts, lambda part: part["whole"].isNotNull()), add, _FOUND)  # not what follows the last match


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES, into: str = "secrets") -> DataFrame:
    """Add ``secrets``, or a column named ``into``: spans (``kind``, ``start``, ``end``) in code points, by start and then by the order of the rules.

    Matches of one rule do not overlap, those of different rules may. A null or
    empty text has none. ``docs`` needs ``doc_id`` and ``text``; rows that share
    an id, or have none, are searched each on its own. An existing column
    of that name is replaced.
    """
    queries = {rule.kind: mandatory_trigrams(rule.pattern) for rule in rules}
    indexed = {kind: sets for kind, sets in queries.items() if sets}
    docs = docs.drop(into)
    if indexed:
        postings = trigram_index(docs, sorted({t for sets in indexed.values() for trigrams in sets for t in trigrams}))
        candidates = rule_candidates(postings, indexed).toDF("_candidate", "_kinds")
        searched = docs.join(candidates, F.col("doc_id").eqNullSafe(F.col("_candidate")), "left")
    else:
        searched = docs.withColumn("_kinds", F.array().cast("array<string>"))
    none = F.array().cast(_FOUND)
    found = []
    for rank, rule in enumerate(rules):
        search = F.col("text").rlike(rule.pattern)
        if rule.kind in indexed:
            search = F.array_contains("_kinds", rule.kind) & search
        found.append(F.when(search, matches(F.col("text"), rule, rank)).otherwise(none))
    return searched.select(
        *docs.columns,
        F.transform(
            F.sort_array(F.concat(*found)),
            lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
        ).alias(into),
    )


def redact_secrets(docs: DataFrame, mark: str = "[secret]", rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``, overlapping ones by a single mark."""
    spans = F.col("_spans")

    def add(state: Column, span: Column) -> Column:
        between = F.struct(state["at"].alias("start"), span["start"].alias("end"))
        kept = F.when(span["start"] < state["at"], state["out"]).otherwise(F.concat(state["out"], F.array(between)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), kept.alias("out"))

    rest = F.struct(F.array_max(F.transform(spans, lambda span: span["end"])).alias("start"), F.length("text").alias("end"))
    kept = F.concat(collected(spans, add, "array<struct<start:int,end:int>>"), F.array(rest))
    # A character's place is found by counting from the front, so each block is first cut out of the text.
    cut = lambda text, start, end: F.substring(text, start + 1, end - start)
    blocks = F.transform(
        blocks_of(kept),
        lambda block: F.struct(block.alias("own"), cut(F.col("text"), block[0]["start"], F.element_at(block, -1)["end"]).alias("text")),
    )
    pieces = F.transform(
        blocks,
        lambda block: F.transform(
            block["own"], lambda piece: cut(block["text"], piece["start"] - block["own"][0]["start"], piece["end"] - block["own"][0]["start"])
        ),
    )
    text = F.when(F.size(spans) > 0, F.array_join(F.flatten(pieces), mark)).otherwise(F.col("text"))
    return find_secrets(docs, rules, into="_spans").withColumn("text", text).select(*docs.columns)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the base kinds, and all spans."""
    found = find_secrets(table(spark, data_dir, "documents").select("doc_id", "text"))
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[number(kind) for kind in BASE_KINDS],
        F.sha2(written(F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )
