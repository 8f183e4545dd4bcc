"""End-to-end jobs: the exploration report document and the staged fraud job chain."""

from __future__ import annotations

import json
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import explore as ex
from riskloom.operators import graph as gr
from riskloom.operators import quality as qa
from riskloom.operators.evaluation import average_precision, confusion_counts, labelled_scores, roc_auc
from riskloom.operators.features import login_features
from riskloom.operators.identity import mature_labels
from riskloom.session import work_dir
from riskloom.sources.readers import read_kyc, read_table, read_transactions


def _rows(df: DataFrame) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def exploration_reports(bronze: DataFrame) -> dict:
    """The six exploration reports over bronze as plain data: missingness, label balance, time
    patterns, amounts, device reuse and rings. Each report is a small aggregate (at most one
    row per date, hour, weekday, band, column or top device), so it is collected."""
    vertices, edges = gr.device_graph(bronze)
    components = gr.connected_components(vertices, edges)
    return {
        "missingness": _rows(qa.missingness(bronze)),
        "label_distribution": _rows(ex.label_distribution(bronze))[0],
        "time_patterns": {"daily": _rows(ex.daily_fraud(bronze).orderBy("event_date")),
                          "weekday": _rows(ex.weekday_fraud(bronze).orderBy("weekday")),
                          "hourly": _rows(ex.hourly_fraud(bronze).orderBy("hour"))},
        "amounts": {"summary": _rows(ex.amount_summary(bronze))[0],
                    "by_label": _rows(ex.amount_by_label(bronze).orderBy("label")),
                    "bands": _rows(ex.amount_bands(bronze).orderBy("band_order"))},
        "device_reuse": {"summary": _rows(ex.device_reuse_summary(bronze))[0],
                         "top_devices": _rows(ex.top_shared_devices(bronze))},
        "rings": _rows(gr.ring_summary(components))[0],
    }


def explore_transactions(spark: SparkSession, bronze: DataFrame, out_path: str) -> DataFrame:
    """Write the exploration document as one JSON file and return it as (section, report) rows."""
    doc = exploration_reports(bronze)
    text = json.dumps(doc, default=str, sort_keys=True)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(out_path)
    return spark.createDataFrame([(k, json.dumps(v, default=str, sort_keys=True)) for k, v in doc.items()],
                                 "section string, report string")


def explore_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six exploration reports over bronze transactions as one JSON document."""
    from riskloom.plans.ingest import ingest_transactions
    out = work_dir(spark, "explore")
    bronze = ingest_transactions(read_transactions(spark, data_dir), f"{out}/ingest")
    return explore_transactions(spark, bronze, f"{out}/report")


LABELS_AS_OF = "2024-03-31 00:00:00"
STAGES = ["ingest", "explore", "features", "train", "evaluate", "monitor"]


def evaluate_candidate(scored: DataFrame, confirmed: DataFrame) -> DataFrame:
    """Quality of a model's test scores by two kinds of ``labels``: those that came with the transactions
    ('reported') and those that confirmations have settled since ('confirmed')."""
    kinds = {"reported": scored.withColumn("label", F.col("is_fraud")),
             "confirmed": scored.join(confirmed.select("transaction_id", F.col("mature_label").alias("label")), "transaction_id")}
    rows = [df.select("transaction_id", "label", F.col("score").alias("risk_score"), F.lit(kind).alias("model_version")) for kind, df in kinds.items()]
    both = rows[0].unionByName(rows[1])
    return (confusion_counts(both).join(average_precision(both), "model_version").join(roc_auc(both).drop("positives"), "model_version")
            .withColumnRenamed("model_version", "labels"))


def run_stages(spark: SparkSession, data_dir: str, stage: str = "all", out_dir: str | None = None, as_of: str = LABELS_AS_OF) -> DataFrame:
    """Run the fraud job chain from raw data to monitoring tables, or one named stage.

    Stages hand over through stored tables under ``out_dir``: bronze and silver, the
    exploration document, the transaction and login features, the boosted-trees model and its test
    scores, evaluation metrics by reported labels and by those confirmed until ``as_of``, and monitoring tables. A single stage reads what earlier
    stages stored (running them first when their output is missing). Returns one row per
    stage run with its status, output rows and seconds.
    """
    from riskloom.plans import ingest as ig
    from riskloom.plans import models as mp
    from riskloom.plans import monitoring as mo
    from riskloom.sources import writers as wr
    if stage != "all" and stage not in STAGES:
        raise ValueError(f"unknown stage {stage!r}; choose one of {STAGES} or 'all'")
    out = out_dir or work_dir(spark, "stages")
    wanted = STAGES if stage == "all" else STAGES[: STAGES.index(stage) + 1]
    report = []

    def bronze():
        return spark.read.parquet(f"{out}/ingest/transactions/bronze")

    for name in wanted:
        done = wr.path_exists(spark, f"{out}/_done/{name}")
        if done and name != stage:
            continue
        t0 = time.perf_counter()
        if name == "ingest":
            rows = ig.ingest_transactions(read_transactions(spark, data_dir), f"{out}/ingest/transactions").count()
            ig.ingest_kyc(read_kyc(spark, data_dir), f"{out}/ingest/kyc")
        elif name == "explore":
            rows = explore_transactions(spark, bronze(), f"{out}/explore").count()
        elif name == "features":
            table = mp.feature_table(bronze(), read_kyc(spark, data_dir))
            table.write.mode("overwrite").partitionBy("event_date").parquet(f"{out}/features")
            login_features(read_table(spark, data_dir, "login_events")).write.mode("overwrite").parquet(f"{out}/login_features")
            rows = spark.read.parquet(f"{out}/features").count()
        elif name == "train":
            _, scored = mp.train_boosted_trees(spark.read.parquet(f"{out}/features"), f"{out}/model")
            scored.write.mode("overwrite").parquet(f"{out}/test_scores")
            rows = spark.read.parquet(f"{out}/test_scores").count()
        elif name == "evaluate":
            scored = spark.read.parquet(f"{out}/test_scores")
            confirmed = mature_labels(bronze(), read_table(spark, data_dir, "fraud_labels"), as_of).where(F.col("mature_label").isNotNull())
            evaluate_candidate(scored, confirmed).write.mode("overwrite").parquet(f"{out}/evaluation")
            rows = spark.read.parquet(f"{out}/evaluation").count()
        else:
            log = read_table(spark, data_dir, "score_log")
            labelled = labelled_scores(log, bronze())
            mo.mon.alert_table(log).write.mode("overwrite").parquet(f"{out}/monitoring/alerts")
            mo.mon.canary_comparison(log, labelled).write.mode("overwrite").parquet(f"{out}/monitoring/canary")
            rows = spark.read.parquet(f"{out}/monitoring/alerts").count()
        spark.createDataFrame([(name,)], "stage string").write.mode("overwrite").parquet(f"{out}/_done/{name}")
        report.append((name, "ok", int(rows), round(time.perf_counter() - t0, 3)))
    return spark.createDataFrame(report, "stage string, status string, output_rows bigint, seconds double")


def run_all_stages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole fraud job chain from raw data to monitoring tables."""
    return run_stages(spark, data_dir, "all")
