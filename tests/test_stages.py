"""The staged job chain and the model jobs that explain or widen training, by their laws."""

import json

import pytest
from pyspark.sql import functions as F

from riskloom.plans import exploration as ex
from riskloom.plans import models as mp
from riskloom.plans import pipeline as pl
from tests.oracle import duck


def test_stages_hand_over_and_resume(spark, sf_dir, tmp_path):
    out = str(tmp_path / "chain")
    first = pl.run_stages(spark, sf_dir, "features", out).collect()
    assert [r["stage"] for r in first] == ["ingest", "explore", "features"]
    con = duck(sf_dir)
    n = con.execute("SELECT count(DISTINCT transaction_id) FROM card_transactions").fetchone()[0]
    assert first[0]["output_rows"] == first[2]["output_rows"] == n
    logins = con.execute("SELECT count(DISTINCT login_id) FROM login_events").fetchone()[0]
    assert spark.read.parquet(f"{out}/login_features").count() == logins
    # The rest of the chain runs on what is stored; finished stages are not repeated.
    rest = pl.run_stages(spark, sf_dir, "all", out).collect()
    assert [r["stage"] for r in rest] == ["train", "evaluate", "monitor"]
    quality = {r["labels"]: r for r in spark.read.parquet(f"{out}/evaluation").collect()}
    assert set(quality) == {"reported", "confirmed"}
    assert all(0 < r["ap"] <= 1 for r in quality.values())
    document = {r["section"]: json.loads(r["report"]) for r in pl.explore_transactions(
        spark, spark.read.parquet(f"{out}/ingest/transactions/bronze"), f"{out}/again").collect()}
    assert document["label_distribution"]["total"] == n
    assert len(document["time_patterns"]["hourly"]) == 24 and len(document["device_reuse"]["top_devices"]) == 10


def test_amounts_by_label(spark, sf_dir):
    got = {r["label"]: r for r in ex.amount_by_label_job(spark, sf_dir).collect()}
    rows = mp.load_bronze(spark, sf_dir, []).where("is_fraud is not null").select("is_fraud", "amount").collect()
    assert set(got) == {"fraud", "legitimate"}
    for label, r in got.items():
        own = [x["amount"] for x in rows if (x["is_fraud"] == 1) == (label == "fraud")]
        known = sorted(x for x in own if x is not None)
        assert r["count"] == len(own)
        assert r["total_amount"] == pytest.approx(sum(known)) and r["mean_amount"] == pytest.approx(sum(known) / len(known))
        assert known[int(len(known) * 0.49)] <= r["median_amount"] <= known[int(len(known) * 0.51)]


def test_reasons_rank_contributions(spark, sf_dir):
    reasons = mp.explain_decisions_job(spark, sf_dir).cache()
    per = reasons.groupBy("transaction_id").agg(F.collect_list(F.struct("reason_rank", F.abs("contribution").alias("size"))).alias("r"))
    rows = per.select(F.array_sort("r").alias("r")).collect()
    assert len(rows) == mp.load_bronze(spark, sf_dir).count()
    assert all([x["reason_rank"] for x in r["r"]] == [1, 2, 3, 4, 5] for r in rows)
    assert all(a["size"] >= b["size"] for r in rows for a, b in zip(r["r"], r["r"][1:]))
    ranked = reasons.select("feature", "importance_rank", "mean_abs_contribution").distinct().orderBy("importance_rank").collect()
    assert all(a["mean_abs_contribution"] >= b["mean_abs_contribution"] for a, b in zip(ranked, ranked[1:]))
