"""Secrets in texts, found through a trigram index.

A regular expression can only match where certain three-letter strings occur: ``AKIA[A-Z0-9]+``
needs both ``aki`` and ``kia``. Each rule's mandatory trigrams are derived from its expression as
a Boolean query, documents are posted under the trigrams that rules ask for, and the postings of
a query are intersected. Only documents that satisfy a rule's query are verified with the
expression itself. Rules without mandatory trigrams are verified on every document.

All work is done by Spark SQL functions; positions count code points.
"""

from __future__ import annotations

import itertools
import re._parser as regex_tree
from dataclasses import dataclass
from re._constants import BRANCH, IN, LITERAL, MAX_REPEAT, MIN_REPEAT, RANGE, SUBPATTERN

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.long_arrays import running, with_cuts
from riskloom.sources.readers import read_table


@dataclass(frozen=True)
class SecretRule:
    """Leftmost non-overlapping matches of ``pattern`` whose ``group`` has at least ``shortest`` characters.

    The pattern must mean the same to Python and Java, and never match an empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


BASE_RULES = (
    SecretRule("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Published formats of service credentials and private keys.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
    SecretRule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abps]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES
SPAN_TYPE = "struct<start:bigint,order:int,kind:string,end:bigint>"
MOST_STRINGS = 32  # longer lists of possible strings are not followed further

Query = frozenset[frozenset[str]]  # any of these sets of trigrams must be there in full


def _grams(strings: set[str]) -> Query:
    """The query that one of the strings occurs; empty when a string is too short to tell."""
    sets = {frozenset(s[k: k + 3] for k in range(len(s) - 2)) for s in strings}
    return frozenset() if frozenset() in sets else frozenset(s for s in sets if not any(o < s for o in sets))


def _strings(node: tuple) -> set[str] | None:
    """All strings a node can match, in lower case, if they are few."""
    op, value = node
    if op is LITERAL:
        return {chr(value).lower()}
    if op is IN and all(kind in (LITERAL, RANGE) for kind, _ in value):
        chars = {chr(c).lower() for kind, v in value for c in ([v] if kind is LITERAL else range(v[0], v[1] + 1))}
        return chars if len(chars) <= 5 else None
    if op is SUBPATTERN:
        return _sequence_strings(value[-1])
    if op is BRANCH:
        parts = [_sequence_strings(branch) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    if op in (MAX_REPEAT, MIN_REPEAT) and value[1] == 1:
        inner = _sequence_strings(value[2])
        return inner if value[0] or inner is None else inner | {""}
    return None


def _sequence_strings(nodes) -> set[str] | None:
    found = {""}
    for node in nodes:
        more = _strings(node)
        if more is None or len(found) * len(more) > MOST_STRINGS:
            return None
        found = {a + b for a, b in itertools.product(found, more)}
    return found


def trigram_query(pattern: str) -> Query:
    """Sets of lower-case trigrams, one of which occurs in full in every text that ``pattern`` matches.

    An empty query means that the pattern has no mandatory trigrams.
    """
    queries, run = [], {""}
    for node in regex_tree.parse(pattern):
        more = _strings(node)
        if more is None or len(run) * len(more) > MOST_STRINGS:
            queries.append(_grams(run))
            run = {""} if more is None else more
        else:
            run = {a + b for a, b in itertools.product(run, more)}
    queries = sorted((q for q in [*queries, _grams(run)] if q), key=len)
    combined: Query = frozenset()
    for q in queries:
        if combined and len(combined) * len(q) > MOST_STRINGS:
            break
        combined = frozenset(a | b for a, b in itertools.product(combined, q)) if combined else q
    return combined


def candidates(docs: DataFrame, rules: tuple[SecretRule, ...] = DEFAULT_RULES) -> DataFrame:
    """doc_id and the ``kinds`` of the rules whose trigram query the document satisfies."""
    needs = [(r.kind, k, gram, len(grams)) for r in rules
             for k, grams in enumerate(sorted(trigram_query(r.pattern), key=sorted)) for gram in sorted(grams)]
    grams = sorted({gram for _, _, gram, _ in needs})
    # A step of its own, because the explode below would lower-case a text once for every trigram.
    lowered = docs.select("doc_id", F.lower("text").alias("text"))
    there = F.array_compact(F.array(*[F.when(F.contains("text", F.lit(g)), F.lit(k)) for k, g in enumerate(grams)]))
    postings = lowered.select("doc_id", F.explode(there).alias("gram")).distinct()
    # The rules' queries by trigram, as constants: their number is that of the rules' trigrams.
    asked = F.array(*[F.array(*[F.struct(F.lit(kind).alias("kind"), F.lit(k).alias("choice"), F.lit(n).alias("needed"))
                                for kind, k, gram, n in needs if gram == g]) for g in grams])
    return (postings.select("doc_id", F.inline(F.element_at(asked, F.col("gram") + 1)))
            .groupBy("doc_id", "kind", "choice", "needed").count().where("count = needed")
            .groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


def _spans(text: Column, rule: SecretRule, order: int) -> Column:
    """Array of (start, order, kind, end) of a rule's matches.

    The text between matches and the matches alternate, so their lengths add up to positions.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("secret"))

    def place(at: Column, part: Column) -> tuple[Column, Column]:
        start = at + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        return end, F.when(F.length(part["secret"]) >= rule.shortest, span)

    found = F.array_compact(running(parts, F.lit(0).cast("bigint"), place, SPAN_TYPE))
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast(f"array<{SPAN_TYPE}>"))


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = DEFAULT_RULES) -> DataFrame:
    """``docs`` with ``secrets``: an array of (start, order, kind, end), by start and then rule order.

    Null and empty texts have none; repeated rows get equal results; an existing column ``secrets``
    is replaced. Matches of different rules may overlap.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = candidates(docs, rules).select(F.col("doc_id").alias("_id"), F.col("kinds").alias("_kinds"))
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    spans = []
    for order, rule in enumerate(rules):
        of_rule = _spans(text, rule, order)
        if trigram_query(rule.pattern):
            of_rule = F.when(F.array_contains("_kinds", rule.kind), of_rule)
        spans.append(F.coalesce(of_rule, F.array().cast(f"array<{SPAN_TYPE}>")))
    return joined.withColumn("secrets", F.sort_array(F.concat(*spans))).select(
        *[c for c in docs.columns if c != "secrets"], "secrets")


def redact_secrets(found: DataFrame) -> DataFrame:
    """Replaces each secret in ``text`` by ``[kind]``; overlapping ones by a single mark."""
    def clean(cut) -> Column:
        def mark(at: Column, span: Column) -> tuple[Column, Column]:
            marked = F.concat(cut(at, span["start"]), F.lit("["), span["kind"], F.lit("]"))
            return F.greatest(at, span["end"]), F.when(span["start"] >= at, marked).otherwise("")

        last = F.array_max(F.transform("secrets", lambda span: span["end"]))
        return F.concat(F.array_join(running(F.col("secrets"), F.lit(0).cast("bigint"), mark, "string"), ""),
                        cut(last, F.length("text").cast("bigint")))

    return found.withColumn("text", F.when(F.size("secrets") > 0, with_cuts(F.col("text"), clean)).otherwise(F.col("text")))


def _written(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def secret_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, a digest of their spans, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["order"] < len(BASE_RULES))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size("secrets") - F.size(F.array_remove(kinds, r.kind))).cast("long").alias(f"n_{r.kind}")
              for r in BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(_written(base), 256).alias("base_sha256"),
                        _written(F.col("secrets")).alias("spans"))
