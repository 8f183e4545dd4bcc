"""Near-duplicate groups by SimHash fingerprints and a covering code.

A document's fingerprint holds, for each of 64 bits, the majority among the hashes of its word
shingles, so similar texts differ in few bits. Documents are linked when their fingerprints
differ in at most ``max_distance`` bits, and groups are the connected components of the links.

Links are found through anchors, the words of a Hamming code over 63 of the bits. One of them lies
within a bit of every value, so also of the value halfway between two fingerprints that differ in two
bits. Each fingerprint is replicated to all anchors within two bits of it; linked fingerprints
meet at one, and only fingerprints that meet are compared. For larger distances the bits are
cut into segments with a code each, so that linked fingerprints are that close in at least one.

Exact copies share a fingerprint and take part once. Anchors where many different fingerprints
meet are not compared pairwise: their members are linked through the values one bit away
instead, which connects the same groups with a fixed number of rows for each member.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators.graph import connected_components
from riskloom.session import work_dir
from riskloom.sources.readers import read_table

HASH_SEED = 42


def simhash(text: str | None, shingle: int = 3) -> int:
    """Signed 64-bit fingerprint of a text: see ``fingerprints``."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z is lowered, only ASCII white space splits
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    size = min(shingle, len(words))
    starts = [0, *ends[: len(words) - size].tolist()]
    hashes = [xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts, (ends[size - 1:] - 1).tolist())]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 8192):
        block = np.array(hashes[at: at + 8192], "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint (signed 64-bit) of every document's whole text.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. Shingles are
    ``shingle`` words joined by a space, repeats included; a shorter text is one shingle. A bit is 1 if
    it is set in over half of the shingles' XXH64 values. Null, empty and blank texts have fingerprint 0.
    """
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return docs.select("doc_id", fingerprint(F.col("text").cast("string")).alias("fingerprint"))


def _segments(max_distance: int) -> list[tuple[int, int, bool]]:
    """(first bit, width, whether it has a code) of segments, one of which every linked pair satisfies.

    A pair satisfies a segment with a code if it differs there in at most two bits, and one without if it agrees
    there. Were a pair outside all of them, it would differ in three bits of each of the first kind and in one
    of the second, which is more than ``max_distance``.
    """
    coded, left = divmod(max_distance + 1, 3)
    coded, exact = coded + (left == 2), int(left == 1)
    width = max(w for w in (7, 15, 31, 63) if w * coded + 7 * exact <= 64) if coded else 0
    out = [(k * width, width, True) for k in range(coded)]
    return out + [(coded * width, 64 - coded * width, False)] * exact


def _syndrome(value: Column, width: int) -> Column:
    """Exclusive or of the positions (from 1) of a value's set bits; it is 0 for the words of the Hamming code."""
    syndrome = F.lit(0).cast("long")
    for b in range(width.bit_length()):
        mask = sum(1 << (p - 1) for p in range(1, width + 1) if p >> b & 1)
        syndrome = syndrome + (F.bit_count(value.bitwiseAND(F.lit(mask))) % 2) * (1 << b)
    return syndrome


def _with_anchors(rows: DataFrame, width: int) -> DataFrame:
    """Replicates rows with a ``_value`` of ``width`` = 2^m - 1 bits to the code words within two bits of it (``anchor``).

    Flipping bits whose positions combine to the syndrome gives a code word; position 0 stands for no bit.
    """
    def bit(p: Column) -> Column:
        return F.when(p == 0, 0).otherwise(F.call_function("shiftleft", F.lit(1).cast("long"), (p - 1).cast("int")))

    first, second = F.col("_first"), F.col("_first").bitwiseXOR(F.col("_syndrome"))
    positions = F.array(*[F.lit(p).cast("long") for p in range(width + 1)])
    return rows.withColumn("_syndrome", _syndrome(F.col("_value"), width)).withColumn("_first", F.explode(positions)).where(
        (first < second) | ((first == 0) & (second == 0))).withColumn(
        "anchor", F.col("_value").bitwiseXOR(bit(first)).bitwiseXOR(bit(second))).drop("_syndrome", "_first")


def at_anchors(prints: DataFrame, max_distance: int) -> DataFrame:
    """Replicates rows with a ``fingerprint`` to the anchors they must be compared at (segment, anchor)."""
    parts = []
    for k, (first, width, coded) in enumerate(_segments(max_distance)):
        value = F.shiftrightunsigned("fingerprint", first)
        if width < 64:
            value = value.bitwiseAND(F.lit((1 << width) - 1))
        rows = prints.select("*", F.lit(k).alias("segment"), value.alias("_value"))
        parts.append((_with_anchors(rows, width) if coded else rows.withColumn("anchor", F.col("_value"))).drop("_value"))
    return functools.reduce(DataFrame.unionByName, parts)


def _bits_apart(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def fingerprint_links(prints: DataFrame, max_distance: int = 2, crowded: int = 32) -> DataFrame:
    """Links (src, dst) between rows of (fingerprint, vertex) with distinct fingerprints that connect
    every two rows whose fingerprints differ in at most ``max_distance`` bits.

    At anchors with up to ``crowded`` members all pairs within the distance are linked. Members of
    other anchors are linked through midpoints (values within half the distance), so the
    number of rows stays proportional to the number of members however many meet.

    Members of shared anchors are written once to a new work folder. They are joined by a sort-merge
    join: a small table of fingerprints can have too many of them to broadcast.
    """
    meeting = work_dir(prints.sparkSession, "simhash-anchors")
    members = F.count(F.lit(1)).over(Window.partitionBy("segment", "anchor"))
    at_anchors(prints, max_distance).withColumn("n", members).where("n > 1").write.parquet(meeting)
    shared = prints.sparkSession.read.parquet(meeting)
    few = shared.where(F.col("n") <= crowded)
    other = few.select("segment", "anchor", F.col("fingerprint").alias("_f"), F.col("vertex").alias("dst"))
    compared = few.join(other.hint("merge"), ["segment", "anchor"]).where(
        (F.col("vertex") < F.col("dst")) & (_bits_apart("fingerprint", "_f") <= max_distance)).select(
        F.col("vertex").alias("src"), "dst")
    many = shared.where(F.col("n") > crowded).select("fingerprint", "vertex").distinct()
    return compared.unionByName(_midpoint_links(many, max_distance)).distinct()


def _midpoint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links rows through the values at most half the distance away from their fingerprints.

    For an even distance 2r, two fingerprints within it share a value within r bits of both, and any
    two that share one are within the distance; at most as many rows meet at a value as it has
    neighbours. For an odd distance, one side is also taken one bit further and compared exactly.
    """
    ball = [0]
    for _ in range(max_distance // 2):
        ball = sorted({m ^ (1 << b) for m in ball for b in range(64)} | {*ball})
    signed = [m - (1 << 64) if m >> 63 else m for m in ball]
    masks = F.array(*[F.lit(m).cast("long") for m in signed])
    near = prints.select("fingerprint", "vertex", F.explode(masks).alias("_m")).select(
        "fingerprint", "vertex", F.col("fingerprint").bitwiseXOR(F.col("_m")).alias("value"))
    if max_distance % 2 == 0:
        met = near.groupBy("value").agg(F.collect_set("vertex").alias("met")).where(F.size("met") > 1)
        return met.select(F.array_min("met").alias("src"), F.explode("met").alias("dst")).where("src < dst")
    bits = F.array(*[F.lit(m).cast("long") for m in [0, *(1 << b for b in range(63)), -(1 << 63)]])
    further = near.select(F.col("vertex").alias("dst"), F.col("fingerprint").alias("_f"),
                          F.col("value").alias("_v"), F.explode(bits).alias("_b")).select(
        "dst", "_f", F.col("_v").bitwiseXOR(F.col("_b")).alias("value"))
    return near.join(further.hint("merge"), "value").where(
        (F.col("vertex") < F.col("dst")) & (_bits_apart("fingerprint", "_f") <= max_distance)).select(
        F.col("vertex").alias("src"), "dst")


def near_duplicates(docs: DataFrame, out_dir: str, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """doc_id, fingerprint (signed 64-bit) and component_id (smallest doc_id of the group) of every document.

    Fingerprints are written once under ``out_dir`` (a new folder). Documents without words share
    fingerprint 0 and form one group. Repeated rows get equal results; an empty table gives an empty one.
    """
    spark = docs.sparkSession
    fingerprints(docs, shingle).write.parquet(f"{out_dir}/fingerprints")
    every = spark.read.parquet(f"{out_dir}/fingerprints")
    every.groupBy("fingerprint").agg(F.min("doc_id").alias("vertex")).write.parquet(f"{out_dir}/distinct")
    distinct = spark.read.parquet(f"{out_dir}/distinct")
    fingerprint_links(distinct, max_distance).write.parquet(f"{out_dir}/links")
    links = spark.read.parquet(f"{out_dir}/links")
    linked = links.select(F.col("src").alias("vertex")).union(links.select("dst")).distinct()
    groups = connected_components(linked, links)
    labels = distinct.join(groups, "vertex", "left").select(
        "fingerprint", F.coalesce("component", "vertex").alias("component_id"))
    return every.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, out_dir: str, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id; repeated rows stay once.

    Rows without a doc_id belong to no group; of those, equal texts stay once.
    """
    copies = near_duplicates(docs, out_dir, shingle, max_distance).where("doc_id <> component_id").select("doc_id").distinct()
    unnamed = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns).withColumn("_unnamed", unnamed).dropDuplicates(
        ["doc_id", "_unnamed"]).drop("_unnamed")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, fingerprints within two bits."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), work_dir(spark, "simhash"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
