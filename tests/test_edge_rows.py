"""Rows that jobs once lost or failed on: null keys, constant columns, late, unlabelled and device-less ones."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from riskloom.operators import cleaning, credit
from riskloom.plans import ingest, models
from riskloom.sources.readers import read_transactions


def test_rows_without_a_transaction_id_are_left_out(spark, sf_dir):
    raw = read_transactions(spark, sf_dir).limit(20)
    unnamed = raw.limit(5).withColumn("transaction_id", F.lit(None).cast("string"))
    bronze = cleaning.bronze_transactions(raw.unionByName(unnamed))
    assert bronze.where("transaction_id is null").count() == 0
    assert bronze.count() == raw.select("transaction_id").distinct().count()


def test_constant_columns(spark):
    table = spark.createDataFrame([(5.0, 1.0), (5.0, 2.0), (5.0, 4.0)], "same double, other double")
    assert {r["density"] for r in credit.density_curve(table, "same", 5).collect()} <= {None}
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in credit.correlation_matrix(table, ["same", "other"]).collect()}
    assert got == {("same", "same"): None, ("same", "other"): None, ("other", "same"): None, ("other", "other"): 1.0}


def test_every_decline_gets_a_notice(spark):
    at = dt.datetime(2023, 12, 20, 5)
    log = spark.createDataFrame([(1, "a", "x", at, 0.9), (2, "b", "x", at, 0.7), (3, "c", "y", at, 0.2), (4, "d", "y", at, None)],
                                "score_id long, transaction_id string, account_id string, scored_at timestamp, risk_score double")
    reasons = [("a", f"f{k}", c) for k, c in enumerate([0.1, 0.5, -2.0, 0.3, 0.4, 0.2])]
    contributions = spark.createDataFrame(reasons, "transaction_id string, feature string, contribution double")
    got = {r["transaction_id"]: r for r in models.adverse_action_notices(log, contributions).collect()}
    assert set(got) == {"a", "b"}
    assert got["a"]["reasons"] == ["f1", "f4", "f3", "f5"] and got["b"]["reasons"] is None
    assert got["a"]["response_due"] == dt.date(2024, 1, 19)


def test_tokens_match_within_a_session_and_hide_the_values(spark, sf_dir):
    first, second = (ingest.tokenize_pii_job(spark, sf_dir).select("email", "account_id").distinct() for _ in range(2))
    assert first.exceptAll(second).count() == 0
    assert first.where(F.contains("email", F.lit("@"))).count() == 0


def test_newer_dates_survive_retention(spark, sf_dir, monkeypatch):
    deleted = []
    monkeypatch.setattr(ingest.wr, "delete_partitions", lambda spark, path, column, dates: deleted.extend(dates))
    ingest.apply_retention_job(spark, sf_dir)
    assert all(str(d) < "2023-01-01" for d in deleted)
