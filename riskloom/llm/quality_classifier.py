"""Text quality by compression.

Two zstandard dictionaries are built, from text labelled good and from text labelled bad. A text
that compresses better with the good dictionary resembles good text. The difference of the two
compressed sizes, divided by the text's own size, is turned into a probability by a logistic
curve fitted on labelled texts that took no part in the dictionaries.

Texts are compressed in blocks, so that a long text is judged by the dictionaries all along and
not by its own earlier part.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.readers import read_table

BLOCK_BYTES = 2048
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries and the calibration: score = 1 / (1 + exp(-(slope * difference + intercept)))."""

    good: bytes
    bad: bytes
    usual: float  # mean difference of labelled texts: what a text without evidence is taken to have
    evidence: float  # bytes of text that weigh as much as that mean
    slope: float
    intercept: float


@functools.lru_cache(maxsize=8)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    shared = zstandard.ZstdCompressionDict(dictionary)
    shared.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=shared, write_content_size=False, write_checksum=False,
                                    write_dict_id=False)


def _sizes(text: str | None, good: bytes, bad: bytes) -> tuple[int, int]:
    """(size of the text, compressed size with the bad less that with the good dictionary), in bytes."""
    data = memoryview((text or "").encode())
    with_good, with_bad = _compressor(good).compress, _compressor(bad).compress
    blocks = [data[at: at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]
    return len(data), sum(len(with_bad(b)) - len(with_good(b)) for b in blocks)


def _compared(text: Column, good: bytes, bad: bytes) -> Column:
    @F.pandas_udf("size long, gain long")
    def sizes(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_sizes(t, good, bad) for t in texts], columns=["size", "gain"], dtype="int64")

    return sizes(text.cast("string"))


def _dictionary(blocks: list[bytes], size: int) -> bytes:
    """A trained dictionary; with too little text to train on, the text itself."""
    try:
        return zstandard.train_dictionary(size, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[:size] or b"\n" * 8


def _fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and intercept by Newton's method, slightly regularised so that separable labels converge.

    Only the ratios of the weights count, so the regularisation is the same for any table size.
    """
    weight = weight / weight.mean()
    scale = float(np.sqrt(np.average((x - np.average(x, weights=weight)) ** 2, weights=weight))) or 1.0
    features = np.column_stack([x / scale, np.ones_like(x)])
    w, ridge = np.zeros(2), np.diag([1e-2, 1e-2])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        gradient = features.T @ (weight * (y - p)) - ridge @ w
        w = w + np.linalg.solve(features.T @ (features * (weight * p * (1 - p))[:, None]) + ridge, gradient)
        if np.abs(gradient).max() < 1e-8:
            break
    return float(w[0] / scale), float(w[1])


def fit_quality(docs: DataFrame, labels: DataFrame, texts_per_class: int = 2000, dictionary_bytes: int = 112 << 10,
                evidence: float = 64.0) -> QualityModel:
    """Fits the model on documents (doc_id, text) with labels (doc_id, quality 1 good or 0 bad).

    About ``texts_per_class`` texts of each class, drawn by a hash of their doc_id, build the
    dictionaries, and as many others fit the calibration; of a text, up to 16 blocks spread over its
    whole length reach the driver, so what the driver holds is bounded by the parameter. The calibration
    weights each text by how many of its class it stands for, so scores follow the table's own share of
    good texts whatever share of each class is drawn. Rows with a
    null text or label are left out. With a class missing, every score is the share of the other.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("quality in (0, 1)")
    counts = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1_000_000)) / 1_000_000.0
    shares = {quality: min(0.5, texts_per_class / n) for quality, n in counts.items()}
    share = F.lit(0.0)
    for quality, of_class in shares.items():
        share = F.when(F.col("quality") == quality, of_class).otherwise(share)
    part = F.when(draw < share, "dictionary").when(draw >= 1 - share, "calibration")
    drawn = known.withColumn("part", part).where("part is not null")
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text is not null").join(
        F.broadcast(drawn), "doc_id")

    n_blocks = F.greatest(F.ceil(F.length("text") / BLOCK_BYTES), F.lit(1)).cast("int")
    step = F.ceil(n_blocks / 16).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), n_blocks - 1, step), lambda k: F.substring(
        F.col("text"), k * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES)))
    samples: dict[int, list[bytes]] = {0: [], 1: []}
    for row in texts.where("part = 'dictionary'").select("quality", blocks.alias("blocks")).toLocalIterator():
        samples[row["quality"]] += [b.encode() for b in row["blocks"] if b]
    good, bad = (_dictionary(sorted(samples[q]), dictionary_bytes) for q in (1, 0))

    found = texts.where("part = 'calibration'").select("quality", _compared(F.col("text"), good, bad).alias("c")).select(
        "quality", "c.size", "c.gain").collect()
    total = sum(counts.values())
    odds = np.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1)) if total else 0.0
    if len({r["quality"] for r in found}) < 2:
        return QualityModel(good, bad, 0.0, evidence, 0.0, float(odds))
    size, gain, y = (np.array([r[c] for r in found], float) for c in ("size", "gain", "quality"))
    usual = float(np.sum(gain[y == 1]) / max(np.sum(size[y == 1]), 1))
    stands_for = np.array([1 / shares[r["quality"]] for r in found])
    slope, intercept = _fit_logistic((gain + evidence * usual) / (size + evidence), y, stands_for)
    return QualityModel(good, bad, usual, evidence, slope, intercept)


def score_quality(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """``docs`` with a column ``name`` from 0 to 1, the probability that a text is good.

    Only the text is looked at. Null and empty texts get the score of a text without evidence.
    """
    compared = docs.withColumn("_sizes", _compared(F.col("text"), model.good, model.bad))
    difference = (F.col("_sizes.gain") + model.evidence * model.usual) / (F.col("_sizes.size") + model.evidence)
    return compared.withColumn(name, 1 / (1 + F.exp(-(difference * model.slope + model.intercept)))).drop("_sizes")


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, by checksum of their id, whose labels never take part in fitting."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def fit_on_labels(spark: SparkSession, docs: DataFrame, data_dir: str) -> QualityModel:
    """The quality model of a data folder, fitted on all labels but the held-out ones."""
    return fit_quality(docs, read_table(spark, data_dir, "labels").where(~held_out()))


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, with a marker on those whose labels were held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_on_labels(spark, docs, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
