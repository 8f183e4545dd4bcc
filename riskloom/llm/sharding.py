"""Placement of keys on shards through a lookup table filled by permutations.

Every shard has its own preference order over the slots of a table of prime size, and shards take
turns claiming their next free slot, so each gets an equal (or weighted) part. A key's hash names a
slot and the slot names the shard: one lookup whatever the number of shards. When a shard leaves
or joins, nearly all other keys stay where they are.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.readers import read_table

TABLE_SIZE = 65_537  # prime, and over a hundred times the shards it is used for


def fill_table(shards: dict[str, int], size: int = TABLE_SIZE) -> list[str]:
    """The shard of each slot. ``shards`` maps names to whole weights: turns taken in each round.

    ``size`` must be prime and at least the number of shards, so that every preference order visits
    every slot and every shard gets one.
    """
    if not shards or any(w < 1 for w in shards.values()):
        raise ValueError("shards must have a weight of at least 1")
    if size < len(shards) or any(size % d == 0 for d in range(2, int(size ** 0.5) + 1)):
        raise ValueError("size must be a prime not below the number of shards")
    names = sorted(shards)
    digests = {s: hashlib.sha256(s.encode()).digest() for s in names}
    at = {s: int.from_bytes(digests[s][:8]) % size for s in names}
    step = {s: 1 + int.from_bytes(digests[s][8:16]) % (size - 1) for s in names}
    table: list[str] = [""] * size
    free = size
    while True:
        for shard in names:
            for _ in range(shards[shard]):
                while table[at[shard]]:
                    at[shard] = (at[shard] + step[shard]) % size
                table[at[shard]] = shard
                free -= 1
                if not free:
                    return table


def place_on_shards(rows: DataFrame, key: str, shards: dict[str, int], size: int = TABLE_SIZE) -> DataFrame:
    """``rows`` with the ``slot`` and ``shard`` of their key; existing columns of these names are replaced.

    Equal keys share a shard; null keys share slot 0's. The broadcast table has ``size`` rows whatever the data.
    """
    table = fill_table(shards, size)
    names = sorted(shards)
    slots = rows.sparkSession.range(1).select(
        F.posexplode(F.from_json(F.lit("[" + ",".join(str(names.index(s)) for s in table) + "]"), "array<int>"))
        .alias("slot", "_shard")).withColumn("shard", F.element_at(F.array(*map(F.lit, names)), F.col("_shard") + 1))
    slot = F.when(F.col(key).isNull(), 0).otherwise(F.pmod(F.xxhash64(F.col(key)), F.lit(size))).cast("int")
    return rows.drop("slot", "shard").withColumn("slot", slot).join(
        F.broadcast(slots.select("slot", "shard")), "slot").select(*[c for c in rows.columns if c not in ("slot", "shard")],
                                                                   "slot", "shard")


def write_shards(placed: DataFrame, path: str) -> None:
    """Writes placed rows as one folder for each shard; large shards keep several files."""
    placed.write.partitionBy("shard").parquet(path)


def shard_documents_job(spark: SparkSession, data_dir: str, n_shards: int = 64) -> DataFrame:
    """Training shard of every document, stable when shards are added or removed."""
    shards = {f"shard-{k:04d}": 1 for k in range(n_shards)}
    return place_on_shards(read_table(spark, data_dir, "documents").select("doc_id"), "doc_id", shards)
