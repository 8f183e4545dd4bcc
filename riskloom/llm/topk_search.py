"""Exact inner-product search over an impact-ordered index.

Candidate vectors are dealt into blocks. In a block every component of every vector is a posting,
and postings of equal dimension and value (their quantised impact) form a segment. Segments are
processed score at a time, largest impact first, and add to the scores of their members for many
queries at once. What the open segments can still add to a score is bounded by the lengths of the query
and of the vector's unread part, so at some point most vectors provably cannot be among the best. The
few that can are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.sources.readers import read_table

BLOCK = 8192  # candidates, and queries, in one task
QUERY_BATCH = 256
CHECKS = (0.85, 0.95, 0.99)  # shares of the squared length read at which proofs are tried


def quantise(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """vec_id and ``v``, the components floor(scale * x); vectors that are null or hold null or
    non-finite components are left out."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform(x, lambda c: F.floor(c * scale)).alias("v"))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def _segments(x: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """(dimension, value, members) of a block's posting segments by descending size of the value."""
    found = []
    for d in range(x.shape[1]):
        order = np.argsort(x[:, d], kind="stable")
        values, starts = np.unique(x[order, d], return_index=True)
        found += [(d, int(v), m) for v, m in zip(values, np.split(order, starts[1:])) if v]
    return iter(sorted(found, key=lambda s: -abs(s[1])))


def _best_scores(scores: np.ndarray, k: int) -> np.ndarray:
    """A lower bound for each column's k-th best; none if there are fewer rows."""
    return np.partition(scores, len(scores) - k, axis=0)[len(scores) - k] if len(scores) >= k else np.full(
        scores.shape[1], np.iinfo(np.int64).min)


def search_block(queries: np.ndarray, query_ids: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of a block for each query (all, if fewer): query_id, vec_id, score."""
    if not len(queries) or not len(x):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    segments = list(_segments(x))
    energy = np.array([v * v * len(m) for _, v, m in segments], float).cumsum()
    stops = {int(np.searchsorted(energy, share * energy[-1])) for share in CHECKS} if segments else set()
    lengths = (x.astype(float) ** 2).sum(axis=1)
    out = []
    for at in range(0, len(queries), QUERY_BATCH):
        q, own = queries[at: at + QUERY_BATCH], query_ids[at: at + QUERY_BATCH]
        scores, unread = np.zeros((len(x), len(q)), np.int64), lengths.copy()
        q_length, columns = np.sqrt((q.astype(float) ** 2).sum(axis=1)), np.ascontiguousarray(q.T)
        possible = None
        for n, (d, value, members) in enumerate(segments):
            scores[members] += value * columns[d]
            unread[members] -= value * value
            if n in stops:
                # One more than k, because a query may meet itself.
                leaders = np.argpartition(scores, max(len(x) - k - 1, 0), axis=0)[max(len(x) - k - 1, 0):]
                exact = np.einsum("lqd,qd->lq", x[leaders], q)
                floor = _best_scores(np.where(ids[leaders] == own, np.iinfo(np.int64).min, exact), k)
                # Rounded up, so that a bound is never too low.
                most = scores + np.ceil(np.sqrt(np.maximum(unread, 0))[:, None] * q_length * (1 + 1e-9) + 1e-6)
                possible = most >= floor
                if possible.mean() < 0.02:
                    break
        else:
            possible = scores >= _best_scores(np.where(ids[:, None] == own, np.iinfo(np.int64).min, scores), k)
        for j, query_id in enumerate(own):
            rows = np.flatnonzero(possible[:, j] & (ids != query_id))
            score = x[rows] @ q[j]
            best = np.lexsort((ids[rows], -score))[:k]
            out.append(np.column_stack([np.full(len(best), query_id), ids[rows][best], score[best]]))
    return pd.DataFrame(np.concatenate(out), columns=["query_id", "vec_id", "score"])


def top_k(candidates: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query, ties to the smaller vec_id:
    query_id, rank (from 1), vec_id, score. Both inputs are (vec_id, v) with whole-number components.

    A query does not match rows of its own vec_id. Missing components of shorter vectors are 0. Repeated
    candidates are found as often as they occur. Candidate and query blocks meet pairwise, each pair in
    its own task, so no task holds more than one block of either.
    """
    sizes = [max(1, -(-df.count() // BLOCK)) for df in (candidates, queries)]
    width = candidates.unionByName(queries).agg(F.max(F.size("v"))).first()[0] or 1

    def dealt(df: DataFrame, own: int, other: int, names: tuple[str, str]) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id", F.lit(own)), F.lit(sizes[own])).cast("int")
        return df.select("vec_id", "v", block.alias(names[0]), F.explode(F.sequence(F.lit(0), F.lit(sizes[other] - 1)))
                         .alias(names[1]))

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        return search_block(_matrix(asked["v"], width), asked["vec_id"].to_numpy(), _matrix(block["v"], width),
                            block["vec_id"].to_numpy(), k)

    cells = ["candidate_block", "query_block"]
    found = dealt(candidates, 0, 1, (cells[0], cells[1])).groupBy(*cells).cogroup(
        dealt(queries, 1, 0, (cells[1], cells[0])).groupBy(*cells)).applyInPandas(
        search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors by quantised inner product for every twentieth vector."""
    vectors = quantise(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors, vectors.where(F.col("vec_id") % 20 == 0))
