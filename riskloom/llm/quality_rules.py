"""Text quality by weak supervision.

Simple rules look at a text and vote that it is good or bad, or abstain. No rule decides alone:
expectation-maximisation estimates from the votes on the whole table how far each rule can be
trusted, and a text is kept when its votes make it more likely good than bad. A rule that misfires, say on a
language it was not written for, shows by bad votes that other rules confirm no more often than by chance.

Text statistics and votes are Spark SQL functions. The estimation needs only how often each
combination of votes occurs, at most three to the power of the number of rules.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import work_dir
from riskloom.sources.readers import read_table

WHITE = r"[\x20\x09-\x0D]+"
GOOD, BAD, ABSTAIN = 1, 0, -1
FEW_WRONG = 0.002  # share of good texts that a rule may call bad while other rules confirm its bad votes
CONFIRMED = 0.25  # how far from chance to certainty other rules must confirm bad votes for all of them to be right


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and counts over the whole text.

    n_words (runs without ASCII white space), word_chars (their code points), n_symbols (``#*$%&|<>``),
    n_upper (capital letters), n_plain_words (words with a letter or digit), n_lines (lines with a word), n_dup_lines (lines with a word equal to
    an earlier line) and n_repeat_words (words in windows of three words that occur more than once).
    A null text counts as an empty one. Windows are compared by 64-bit hashes.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = docs.select("doc_id", text.alias("text"), F.array_remove(F.split(text, WHITE), "").alias("w"),
                        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    n = F.size("w")
    length = F.greatest(n - 2, F.lit(0))
    pairs = F.zip_with(F.slice("w", 1, length), F.slice("w", F.least(F.lit(2), n + 1), length), lambda a, b: F.xxhash64(a, b))
    windows = F.zip_with(pairs, F.slice("w", F.least(F.lit(3), n + 1), length), lambda a, b: F.xxhash64(a, b))
    counted = words.select(
        "doc_id", n.cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", WHITE, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("text", r"\P{Lu}+", "")).cast("long").alias("n_upper"),
        F.size(F.filter("w", lambda w: w.rlike(r"[\p{L}\p{N}]"))).cast("long").alias("n_plain_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("h"))
    # Equal windows stand side by side once sorted; most texts have none and skip the sort.
    placed = F.sort_array(F.transform("h", lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
    ordered = counted.withColumn("s", F.when(F.size(F.array_distinct("h")) < F.size("h"), placed)).drop("h")
    m = F.size("s")
    twice = F.zip_with(F.slice("s", 1, m - 1), F.slice("s", 2, m - 1),
                       lambda a, b: F.when(a["h"] == b["h"], F.array(a["at"], b["at"])))
    found = ordered.withColumn("p", F.when(F.col("s").isNotNull(), F.sort_array(F.array_distinct(
        F.flatten(F.filter(twice, lambda x: x.isNotNull())))))).drop("s")
    k = F.size("p")
    new_words = F.zip_with(F.slice("p", 1, k - 1), F.slice("p", 2, k - 1), lambda a, b: F.least(b - a, F.lit(3)))
    repeated = F.when(F.col("p").isNotNull(), F.aggregate(new_words, F.lit(3), lambda a, b: a + b)).otherwise(0)
    return found.withColumn("n_repeat_words", repeated.cast("long")).drop("p")


def _vote(value: Column, good: Column, bad: Column) -> Column:
    return F.when(value.isNull(), ABSTAIN).when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def default_votes() -> dict[str, Column]:
    """Rules over ``text_statistics``: each votes good, bad or abstains."""
    words, chars, lines = (F.when(F.col(c) > 0, F.col(c)) for c in ("n_words", "word_chars", "n_lines"))
    symbols, upper, repeats = F.col("n_symbols") / chars, F.col("n_upper") / chars, F.col("n_repeat_words") / words
    width, copies, plain = chars / words, F.col("n_dup_lines") / lines, F.col("n_plain_words") / words
    return {
        "word_length": _vote(width, width.between(3, 12), (width < 2) | (width > 20)),
        "symbols": _vote(symbols, symbols < 0.01, symbols > 0.08),
        "capitals": _vote(upper, upper < 0.15, upper > 0.5),
        "repeats": _vote(repeats, repeats < 0.1, repeats > 0.35),
        "copied_lines": _vote(copies, copies < 0.1, copies > 0.35),
        "plain_words": _vote(plain, plain > 0.9, plain < 0.7),
    }


Trust = list[dict[int, tuple[float, float]]]  # by rule and vote: how often good and bad texts get it


def _evidence(if_good: float, if_bad: float) -> float:
    return math.log(if_good / if_bad)


def _posterior(votes: tuple[int, ...], share: float, trust: Trust) -> float:
    odds = _evidence(share, 1 - share) + sum(
        _evidence(*of_rule[vote]) for vote, of_rule in zip(votes, trust) if vote != ABSTAIN)
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))


def wrong_bad_votes(counts: dict[tuple[int, ...], int]) -> list[float]:
    """For each rule, a first estimate of how often it wrongly calls good texts bad.

    Texts that a rule calls bad are compared with all others by how often another rule calls them bad.
    Without a difference all bad votes count as wrong, from ``CONFIRMED`` on none do, and in between a part.
    The first few votes count as confirmed, so a rule is trusted until there is evidence; so is a rule without others.
    """
    total, rules = sum(counts.values()), len(next(iter(counts), ()))
    found = []
    for k in range(rules):
        called = {True: 0, False: 0}  # texts by whether the rule calls them bad
        shared = {True: 0, False: 0}  # those of them that another rule calls bad
        for votes, n in counts.items():
            called[votes[k] == BAD] += n
            shared[votes[k] == BAD] += n * (BAD in votes[:k] + votes[k + 1:])
        confirmed, chance = (shared[True] + 5) / (called[True] + 5), shared[False] / (called[False] + 1)
        wrong = 1 - (confirmed - chance) / (1 - chance) / CONFIRMED if rules > 1 else 0.0
        found.append(max(FEW_WRONG, min(1.0, wrong) * called[True] / (total + 1)))
    return found


def estimate_trust(counts: dict[tuple[int, ...], int], rounds: int = 500) -> tuple[float, Trust]:
    """Share of good texts, and for each rule how often good and bad texts get each of its votes.

    ``counts`` has the number of texts by combination of votes. Later estimates maximise the likelihood of
    the votes that were cast. A good vote never counts against a text and a bad vote never for it. What
    ``wrong_bad_votes`` finds is a prior that weighs as much as all texts together: votes can overrule it, but it keeps the
    classes from settling on one kind of bad text alone. Every estimate keeps away from 0 and 1.
    """
    starts = [{GOOD: (0.9, 0.6), BAD: (wrong, max(0.2, wrong))} for wrong in wrong_bad_votes(counts)]
    share, trust = 0.8, starts
    total = sum(counts.values())
    for _ in range(rounds):
        good = {votes: _posterior(votes, share, trust) for votes in counts}
        n_good = sum(n * good[v] for v, n in counts.items())
        new_share = (n_good + 4) / (total + 5)
        trust = []
        for k in range(len(next(iter(counts), ()))):
            of_rule = {}
            for vote, (prior_good, prior_bad) in starts[k].items():
                of_good = sum(n * good[v] for v, n in counts.items() if v[k] == vote)
                of_bad = sum(n * (1 - good[v]) for v, n in counts.items() if v[k] == vote)
                weight = 1 if vote == GOOD else total + 1
                if_good, if_bad = (of_good + weight * prior_good) / (n_good + weight), (of_bad + prior_bad) / (total - n_good + 1)
                of_rule[vote] = if_good, (min if vote == GOOD else max)(if_good, if_bad)
            trust.append(of_rule)
        moved, share = abs(new_share - share), new_share
        if moved < 1e-9:
            break
    return share, trust


def judge(statistics: DataFrame, votes: dict[str, Column] | None = None) -> DataFrame:
    """``statistics`` with ``p_good``, the probability from the rules' votes that a text is good.

    ``statistics`` is read twice, so it should be stored. An empty table gives an empty result.
    """
    votes = votes or default_votes()
    voted = statistics.withColumn("_votes", F.array(*votes.values()))
    counts = {tuple(r["_votes"]): r["count"] for r in voted.groupBy("_votes").count().collect()}
    share, trust = estimate_trust(counts)
    odds = F.lit(_evidence(share, 1 - share))
    for k, of_rule in enumerate(trust):
        vote = F.element_at("_votes", k + 1)
        odds = odds + F.when(vote == GOOD, _evidence(*of_rule[GOOD])).when(
            vote == BAD, _evidence(*of_rule[BAD])).otherwise(0.0)
    return voted.withColumn("p_good", 1 / (1 + F.exp(-odds))).drop("_votes")


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep: fixed limits on length and repetition first, then the rules' verdict."""
    path = work_dir(spark, "quality-rules")
    text_statistics(read_table(spark, data_dir, "documents")).write.parquet(path)
    judged = judge(spark.read.parquet(path))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.col("p_good") >= 0.5)).alias("kept"), "p_good")
