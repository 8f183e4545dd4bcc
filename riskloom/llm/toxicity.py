"""Toxic texts by compression distance.

Two zstandard dictionaries are built, one of words typical of toxic texts and one of words typical of
ordinary texts. A text is read in windows of a few dozen words. A window that the toxic dictionary
compresses better than the ordinary one speaks for toxicity, by as many bytes as it saves. A
logistic curve, fitted on labelled texts that took no part in the dictionaries, turns what all windows
and the worst of them save into a probability.

Each word is compressed as a code of fixed length. Otherwise a short insult would save too little to
be noticed, and pieces of harmless words would match by chance.
"""

from __future__ import annotations

import functools
import hashlib
import math
import re
from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.readers import read_table

NOT_LETTERS = re.compile(r"[\W\d_]+")
CODE_BYTES = 16
WINDOW_WORDS = 64
SETTLED_WORDS = 30  # a text's rate of saved bytes is taken over at least about this many words
NOTABLE = 4  # saved bytes from which a window counts as toxic: a quarter of a word


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries, and the logistic curve over the three features of ``_features``."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]
    intercept: float


def words_of(text: str | None) -> list[str]:
    """Runs of letters, in lower case."""
    return NOT_LETTERS.sub(" ", (text or "").lower()).split()


@functools.lru_cache(maxsize=400_000)
def _code(word: str) -> bytes:
    return hashlib.blake2b(word.encode(), digest_size=CODE_BYTES).digest()


def _dictionary(words: list[str]) -> bytes:
    """The best words last, where they are cheapest to refer to."""
    return b"".join(map(_code, reversed(words))) or bytes(CODE_BYTES)


@functools.lru_cache(maxsize=8)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    shared = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters.from_level(
        3, strategy=zstandard.STRATEGY_DFAST, min_match=6, dict_size=len(dictionary),
        write_content_size=False, write_checksum=False, write_dict_id=False)
    shared.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=shared, compression_params=settings)


def window_gains(text: str | None, toxic: bytes, ordinary: bytes) -> tuple[int, list[int]]:
    """(number of words, bytes that the toxic dictionary saves over the ordinary one in each window)."""
    codes = [_code(w) for w in words_of(text)]
    with_toxic, with_ordinary = _compressor(toxic).compress, _compressor(ordinary).compress
    windows = [b"".join(codes[at: at + WINDOW_WORDS]) for at in range(0, len(codes), WINDOW_WORDS)]
    return len(codes), [len(with_ordinary(w)) - len(with_toxic(w)) for w in windows]


def _features(text: Column, toxic: bytes, ordinary: bytes) -> Column:
    """Array of three: saved bytes a word, those of the worst window a word, share of toxic windows."""
    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        rows = []
        for t in texts:
            n, gains = window_gains(t, toxic, ordinary)
            rows.append([sum(gains) / (n + SETTLED_WORDS), max(gains, default=0) / WINDOW_WORDS,
                         sum(g >= NOTABLE for g in gains) / (len(gains) + 1)])
        return pd.Series(rows, dtype=object)

    return features(text.cast("string"))


def _distinct_words(text: Column) -> Column:
    @F.pandas_udf("array<string>")
    def distinct(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: list(set(words_of(t))))

    return distinct(text)


def typical_words(texts: DataFrame, most: int, least_evidence: float = 12.0, least_ratio: float = 8.0
                  ) -> tuple[list[str], list[str], list[str]]:
    """Words typical of toxic texts, those typical of ordinary ones, and the most frequent of all, best first.

    ``texts`` has ``text`` and ``toxic`` (1 or 0). A word is typical of a class if its share of texts with
    the word is ``least_ratio`` times the other's and the log-likelihood ratio of the two shares is at
    least ``least_evidence``. Each list has at most ``most`` words.
    """
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    n1, n0 = (max(sizes.get(k, 0), 1) for k in (1, 0))
    counts = texts.select("toxic", F.explode(_distinct_words(F.col("text"))).alias("word")).groupBy("word").agg(
        F.sum("toxic").cast("double").alias("k1"), F.sum(1 - F.col("toxic")).cast("double").alias("k0"))

    def surprise(k: Column, n: Column) -> Column:  # n log n terms of the likelihood, 0 for 0
        return F.when(k > 0, k * F.log(k / n)).otherwise(0.0)

    k1, k0, both = F.col("k1"), F.col("k0"), F.col("k1") + F.col("k0")
    apart = surprise(k1, F.lit(n1)) + surprise(n1 - k1, F.lit(n1)) + surprise(k0, F.lit(n0)) + surprise(n0 - k0, F.lit(n0))
    together = surprise(both, F.lit(n1 + n0)) + surprise(n1 + n0 - both, F.lit(n1 + n0))
    rated = counts.select("word", "k1", "k0", (2 * (apart - together)).alias("evidence")).persist()
    telling = rated.where(F.col("evidence") >= least_evidence)
    best = [F.desc("evidence"), F.asc("word")]
    toxic = telling.where(k1 / n1 > least_ratio * k0 / n0).orderBy(*best).limit(most)
    ordinary = telling.where(k0 / n0 > least_ratio * k1 / n1).orderBy(*best).limit(most)
    frequent = rated.orderBy(F.desc(k1 + k0), F.asc("word")).limit(most)
    found = tuple([r["word"] for r in part.collect()] for part in (toxic, ordinary, frequent))
    rated.unpersist()
    return found


def fit_toxicity(docs: DataFrame, labels: DataFrame, texts_per_class: int = 50_000, dictionary_words: int = 300) -> ToxicityModel:
    """Fits the model on documents (doc_id, text) with labels (doc_id, toxic 1 or 0).

    At most about ``texts_per_class`` whole texts of each class, drawn by a hash of their doc_id, take part: seven in
    ten build the dictionaries, the others fit the curve, each weighted by how many of its class it stands for. Words
    are counted in Spark; each dictionary holds at most ``dictionary_words`` typical words and as many frequent ones,
    so the driver's share is bounded. Rows with a null text or label are left out. With a class missing, every score
    is about the share of the other.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    shares = {k: min(1.0, texts_per_class / n) for k, n in counts.items()}
    share = F.when(F.col("toxic") == 1, shares.get(1, 1.0)).otherwise(shares.get(0, 1.0))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("toxic")), F.lit(1_000_000)) / 1_000_000.0
    drawn = known.where(draw < share).withColumn("stands_for", 1 / share).withColumn(
        "builds", F.pmod(F.xxhash64("doc_id", F.lit("toxicity part")), F.lit(10)) < 7)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text is not null").join(
        F.broadcast(drawn), "doc_id")

    toxic_words, ordinary_words, frequent = typical_words(texts.where("builds"), dictionary_words)
    told = {*toxic_words, *ordinary_words}
    shared = [w for w in frequent if w not in told]
    toxic, ordinary = _dictionary(toxic_words + shared), _dictionary(ordinary_words + shared)

    rows = texts.where("not builds").select("toxic", "stands_for", array_to_vector(
        _features(F.col("text"), toxic, ordinary)).alias("features")).persist()
    n = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(n) < 2:
        rows.unpersist()
        return ToxicityModel(toxic, ordinary, (0.0, 0.0, 0.0), math.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1)))
    curve = LogisticRegression(labelCol="toxic", weightCol="stands_for", regParam=1e-3, maxIter=50).fit(rows)
    rows.unpersist()
    return ToxicityModel(toxic, ordinary, tuple(float(w) for w in curve.coefficients), float(curve.intercept))


def score_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """``docs`` with a column ``name`` from 0 to 1, the probability that a text is toxic.

    Only the text is looked at, all of it. Null texts and texts without words get the score of a text
    without evidence.
    """
    found = docs.withColumn("_features", _features(F.col("text"), model.toxic, model.ordinary))
    logit = F.lit(model.intercept)
    for k, weight in enumerate(model.weights):
        logit = logit + F.col("_features")[k] * weight
    return found.withColumn(name, 1 / (1 + F.exp(-logit))).drop("_features")


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, by checksum of their id, whose labels never take part in fitting."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def toxicity_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with a marker on those whose labels were held out. Insults are rare and missing
    them is worse than a second look, so a text counts as toxic from a probability of 0.3 on."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                              (F.col("score") >= 0.3).cast("int").alias("predicted"))
