"""Mixing sources to target weights.

Documents hang in a tree of groups, such as domain, language and source. A token budget is handed
down from the root: each group gets its weight's share of its parent's budget. A group that lacks the
tokens leaves the rest to its siblings, and only what a whole branch cannot use goes to the
branches beside it. Each leaf then fills its budget from seeded epochs: every epoch is another
random order of the leaf's documents, whole epochs are taken in full, and the last one up to the
budget.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.session import work_dir
from riskloom.sources.readers import read_table

ROWS_PER_BUCKET = 20_000
MOST_LEAVES = 100_000


def share_out(budget: float, weights: Mapping, supply: Mapping) -> dict:
    """Divides ``budget`` by weight among keys that can take at most their ``supply``.

    What a key cannot take is divided among the others, again by weight; keys of weight 0 come last.
    """
    given = dict.fromkeys(supply, 0.0)
    for wanted in ([k for k in supply if weights[k] > 0], [k for k in supply if weights[k] <= 0]):
        open_keys, left = set(wanted), budget - sum(given.values())
        while open_keys and left > 1e-9:
            total = sum(weights[k] or 1.0 for k in open_keys)
            full = {k for k in open_keys if supply[k] <= left * (weights[k] or 1.0) / total}
            if not full:
                given |= {k: left * (weights[k] or 1.0) / total for k in open_keys}
                break
            given |= {k: float(supply[k]) for k in full}
            left -= sum(supply[k] for k in full)
            open_keys -= full
    return given


def leaf_budgets(supply: Mapping[tuple, float], weights: Mapping[tuple, float], budget: float) -> dict[tuple, float]:
    """Tokens for each leaf. ``supply`` maps leaf paths to the tokens they can give; ``weights`` maps
    paths of any length to weights among their siblings, 1 where missing."""
    def descend(prefix: tuple, amount: float) -> dict[tuple, float]:
        below: dict[tuple, float] = {}
        for path, tokens in supply.items():
            if path[: len(prefix)] == prefix:
                child = path[: len(prefix) + 1]
                below[child] = below.get(child, 0.0) + tokens
        given = share_out(amount, {c: weights.get(c, 1.0) for c in below}, below)
        if all(len(child) == depth for child in below):
            return given
        return {leaf: tokens for child in below for leaf, tokens in descend(child, given[child]).items()}

    depth = len(next(iter(supply), ()))
    return descend((), budget) if supply else {}


def whole_budget(tokens: Mapping[tuple, float], weights: Mapping[tuple, float], most_epochs: int) -> float:
    """The smallest budget from which every leaf gets all its ``tokens`` at least once.

    Leaves can take up to ``most_epochs`` times their tokens. Nothing is asked for groups of weight 0.
    """
    depth = len(next(iter(tokens), ()))
    needs = {leaf: (float(n), float(n * most_epochs)) for leaf, n in tokens.items()}  # least and most by group
    for above in range(depth - 1, -1, -1):
        groups: dict[tuple, list] = {}
        for path, (least, most) in needs.items():
            groups.setdefault(path[:above], []).append((weights.get(path, 1.0), least, most))
        needs = {}
        for group, members in groups.items():
            level = max((least / w for w, least, _ in members if w > 0), default=0.0)
            needs[group] = sum(min(most, level * w) for w, _, most in members), sum(most for *_, most in members)
    return needs[()][0] if needs else 0.0


def _order(key: str, epoch: Column, seed: int) -> Column:
    """Place of a row in an epoch's order: a whole number below 2^63."""
    return F.shiftrightunsigned(F.xxhash64(F.col(key), epoch.cast("int"), F.lit(seed)), 1)


def _last_places(counted: DataFrame, plan: DataFrame, seed: int) -> dict[tuple, int]:
    """For each leaf of ``plan`` (leaf, epoch, rest, buckets), the place in the epoch's order at which
    the tokens of the rows so far reach ``rest``.

    Places are first summed up in ranges, then row by row in the one range where the budget ends, so
    no task ever orders a whole leaf.
    """
    placed = counted.join(F.broadcast(plan), "leaf").withColumn("place", _order("key", F.col("epoch"), seed)).withColumn(
        "bucket", F.floor(F.col("place") / float(1 << 63) * F.col("buckets")))
    sums = placed.groupBy("leaf", "rest", "bucket").agg(F.sum("n_tokens").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("leaf").orderBy("bucket"))
    ends = sums.withColumn("to", so_far).where((F.col("to") >= F.col("rest")) & (F.col("to") - F.col("n") < F.col("rest")))
    rows = placed.join(ends.select("leaf", "bucket", (F.col("to") - F.col("n")).alias("before")), ["leaf", "bucket"])
    reached = F.col("before") + F.sum("n_tokens").over(Window.partitionBy("leaf").orderBy("place"))
    found = rows.select("leaf", "place", "rest", reached.alias("reached")).where("reached >= rest")
    return {tuple(r["leaf"]): r["last"] for r in found.groupBy("leaf").agg(F.min("place").alias("last")).collect()}


def mix_sources(docs: DataFrame, levels: Mapping[str, Column], tokens: Column, weights: Mapping[tuple, float],
                out_dir: str, key: str = "doc_id", budget: int | None = None, budget_share: float = 1.0,
                most_epochs: int = 4, seed: int = 1, keep_all: bool = False) -> DataFrame:
    """Selected rows of ``docs`` with ``epoch`` (from 0) and ``n_tokens``; existing columns of these names are replaced.

    ``levels`` gives the tree's groups from the top, by name; nulls form groups of their own. ``budget`` is in
    tokens, by default ``budget_share`` of all there are; no document is used in more than ``most_epochs``
    epochs. With ``keep_all`` the budget is raised, where needed, until every leaf of positive weight gets at
    least one whole epoch, so weights are reached by repeating documents and not by leaving some out. A leaf stops with the document that reaches its budget. Rows with equal ``key`` are selected
    together; rows without tokens come with the place they have, and leaves without tokens once. An empty table gives an empty result.

    Token counts are written once under ``out_dir`` (a new folder); texts are never shuffled. The driver
    holds a few numbers for each leaf, of which there may be at most 100,000.
    """
    spark = docs.sparkSession
    leaf = F.array(*[F.coalesce(F.concat(F.lit("="), c.cast("string")), F.lit("")) for c in levels.values()])
    docs.select(F.col(key).alias("key"), leaf.alias("leaf"), tokens.cast("long").alias("n_tokens")).write.parquet(
        f"{out_dir}/tokens")
    counted = spark.read.parquet(f"{out_dir}/tokens")
    totals = counted.groupBy("leaf").agg(F.sum("n_tokens").alias("n"), F.count(F.lit(1)).alias("rows")).limit(
        MOST_LEAVES + 1).collect()
    if len(totals) > MOST_LEAVES:
        raise ValueError(f"the tree has more than {MOST_LEAVES} leaves")
    have = {tuple(r["leaf"]): r["n"] or 0 for r in totals}
    rows = {tuple(r["leaf"]): r["rows"] for r in totals}
    names = {marked: tuple(v[1:] if v else None for v in marked) for marked in have}
    amount = budget if budget is not None else budget_share * sum(have.values())
    if keep_all:
        amount = max(amount, whole_budget({names[m]: n for m, n in have.items()}, weights, most_epochs))
    amount = min(amount, most_epochs * sum(have.values()))
    given = leaf_budgets({names[m]: float(n * most_epochs) for m, n in have.items()}, weights, amount)

    whole = {m: round(given[names[m]]) // n if n else 1 for m, n in have.items()}
    rest = {m: round(given[names[m]]) % n if n else 0 for m, n in have.items()}
    plan = [(list(m), whole[m], rest[m], 1 + rows[m] // ROWS_PER_BUCKET) for m in have if rest[m]]
    last = _last_places(counted, spark.createDataFrame(
        plan, "leaf array<string>, epoch int, rest long, buckets long"), seed) if plan else {}
    epochs = [(list(m), e, (1 << 63) - 1) for m in have for e in range(whole[m])]
    epochs += [(list(m), whole[m], last[m]) for m in last]

    kept = [F.col(c) for c in docs.columns if c not in ("epoch", "n_tokens")]
    wanted = F.broadcast(spark.createDataFrame(epochs, "_leaf array<string>, epoch int, _last long"))
    return (docs.select(*kept, leaf.alias("_of")).join(wanted, F.col("_of") == F.col("_leaf"))
            .where(_order(key, F.col("epoch"), seed) <= F.col("_last")).select(*kept, "epoch", tokens.cast("long").alias("n_tokens")))


def word_count(text: str = "text") -> Column:
    """Words of a text, as a token measure that needs no tokenizer; null texts have none."""
    words = F.array_remove(F.split(F.coalesce(F.col(text).cast("string"), F.lit("")), r"[\x20\x09-\x0D]+"), "")
    return F.size(words)


# The crawl is the largest source; the others are curated collections.
CRAWL_SOURCES = ("src0",)


def document_levels() -> dict[str, Column]:
    """Domain, language and source of a document."""
    domain = F.when(F.col("source").isin(*CRAWL_SOURCES), "crawl").otherwise("curated")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


# Weights among siblings: curated text counts twice as much as the crawl, English as much as any two other languages.
DOCUMENT_WEIGHTS = {("crawl",): 1.0, ("curated",): 2.0, ("crawl", "en"): 2.0, ("curated", "en"): 2.0}


def mix_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mix as large as the corpus: documents and epochs selected to reach the target weights."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    mixed = mix_sources(docs, document_levels(), word_count(), DOCUMENT_WEIGHTS, work_dir(spark, "mixing"))
    return mixed.select("doc_id", "epoch", document_levels()["domain"].alias("domain"), "lang", "source", "n_tokens")
