"""Runs of words that repeat with a period, such as a looping generator or a page pasted many times leaves.

A run of period q is a stretch of words in which words q apart are equal. Comparing a text with itself,
it is a diagonal: every word of the run after the first q ones matches its earlier occurrence q words
before, so the match length at lag q grows word by word and ends where the run ends.

Following all earlier occurrences of a frequent word would take time that grows with the square of the
text. So an occurrence is looked up together with the words that follow it, as many as the lag is long, rounded up
to a power of two. Inside a run, the latest earlier occurrence of such a stretch lies exactly one period
back: a closer one would make the period shorter. One lag for each word is left to follow, in as many passes as
the text's length has binary digits, and passes end as soon as no stretch occurs twice.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SHORTEST, PERIODS = 6, 4  # a run has at least six words and four periods
RUN = "start bigint, length bigint, period bigint"


def find_runs(words: list) -> list[tuple[int, int, int]]:
    """All runs of a list of words as (start, length, period), ordered by start, then period.

    A run's period is its smallest one, and no neighbouring word extends it. Runs may overlap. Takes time in
    proportion to n log n and memory in proportion to n, whatever the words are.
    """
    # Every run holds a stretch of SHORTEST - 1 words twice, which few texts do.
    stretches = list(zip(*(words[k:] for k in range(SHORTEST - 1))))
    if len(set(stretches)) == len(stretches):
        return []
    first: dict = {}
    names = [first.setdefault(word, at) for at, word in enumerate(words)]  # equal stretches have equal names
    runs, size = [], 1
    while len(first) < len(names) and PERIODS * (size // 2 + 1) <= len(words):
        latest, lag, since = {}, 0, 0
        for at, name in enumerate(names):
            found = at - latest.get(name, at)
            latest[name] = at
            if found != lag:  # the diagonal ends here
                if size // 2 < lag <= size and (length := at - since + size - 1 + lag) >= max(SHORTEST, PERIODS * lag):
                    runs.append((since - lag, length, lag))
                lag, since = found, at
        if size // 2 < lag <= size and (length := len(names) - since + size - 1 + lag) >= max(SHORTEST, PERIODS * lag):
            runs.append((since - lag, length, lag))
        first = {}
        names = [first.setdefault(pair, at) for at, pair in enumerate(zip(names, names[size:]))]
        size *= 2
    return sorted(runs, key=lambda run: (run[0], run[2]))


def repeated_spans(runs: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Spans (start, end) of words that repeat an earlier period of a run, joined where they touch."""
    at = end = -1
    for start, stop in sorted((start + period, start + length) for start, length, period in runs):
        if start > end:
            if end > at:
                yield at, end
            at, end = start, stop
        end = max(end, stop)
    if end > at:
        yield at, end


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    """The words without those that repeat an earlier period."""
    kept, at = [], 0
    for start, end in repeated_spans(runs):
        kept += words[at:start]
        at = end
    return kept + words[at:]


def periodic_runs(text: Column) -> Column:
    """Struct of ``runs`` (array of start, length, period, counted in words from 0) and ``collapsed``, the text's
    words, joined by single spaces, with each run cut to its first period.

    Words are separated by spaces, tabs and line breaks. A null text has no words.
    """
    @F.pandas_udf(f"runs array<struct<{RUN.replace(' bigint', ':bigint')}>>, collapsed string")
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = WORD.findall(text or "")
            runs = find_runs(words)
            rows.append(([dict(zip(("start", "length", "period"), run)) for run in runs], " ".join(collapse(words, runs))))
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    return search(text.cast("string"))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with every run in ``text`` cut to its first period; texts without runs stay as they are."""
    found = docs.withColumn("_found", periodic_runs(F.col("text")))
    return found.withColumn("text", F.when(F.size("_found.runs") > 0, F.col("_found.collapsed")).otherwise(F.col("text"))).drop("_found")


def _strongest(runs: Column) -> Column:
    """The run with the most periods; ties go to the smaller start, then the smaller period.

    Lengths and periods are compared as whole numbers, so that no rounding decides.
    """
    def better(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast(f"struct<{RUN.replace(' bigint', ':bigint')}>"), better)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_runs, the strongest run (start, length, period, exponent_milli: periods in thousandths;
    nulls without a run) and SHA-256 digests of the list of runs and of the collapsed text.

    Repeated rows give repeated results; columns besides doc_id and text are ignored.
    """
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found"))
    best = found.select("doc_id", "found", _strongest(F.col("found.runs")).alias("best"))
    line = F.transform("found.runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return best.select(
        "doc_id", F.size("found.runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("found.collapsed", 256).alias("collapsed_sha256"))
