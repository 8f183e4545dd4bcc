"""Jobs for investigators against reference SQL, brute force and their laws."""

import itertools

import pytest
from pyspark.sql import functions as F
from riskloom.operators import response as rs
from riskloom.operators.models import positive_probability


def test_money_is_followed_to_the_end_and_never_back_in_time(spark):
    # Made-up transfers: a chain of 12, a circle back to the source, and money that left before any arrived.
    rows = [(f"t{k}", f"a{k}", f"a{k + 1}", k + 1) for k in range(12)]
    rows += [("back", "a12", "a0", 20), ("early", "a5", "x", 2), ("same", "a5", "y", 5), ("none", "b", "c", 9)]
    transfers = spark.createDataFrame(rows, "transfer_id string, src_account string, dst_account string, t int").select(
        "*", F.timestamp_seconds("t").alias("event_time"), F.lit("completed").alias("status"), F.lit(" usd").alias("currency"),
        F.when(F.col("t") != 3, 1.5).alias("amount"))
    sources = spark.createDataFrame([("a0", 0)], "account_id string, t int").select("account_id", F.timestamp_seconds("t").alias("tainted_from"))
    found = {r["account_id"]: r for r in rs.trace_stolen_funds(transfers, sources).withColumn("t", F.unix_seconds("tainted_from")).collect()}
    assert {a: r["t"] for a, r in found.items()} == {"a0": 0, **{f"a{k}": k for k in range(1, 13)}}
    assert found["a0"]["is_source"] and not found["a1"]["is_source"]
    assert found["a3"]["amount"] == 0 and found["a4"]["amount"] == 1.5 and found["a4"]["currency"] == "USD"
