"""Ingestion, storage, quality and sampling jobs: reference SQL, reruns and sampling bounds."""

import math
import tempfile

import pytest

from riskloom.plans import ingest as ig
from riskloom.sources.readers import read_transactions
from tests.oracle import assert_same

CASES = [
    (ig.ingest_transactions_job, ig.INGEST_TRANSACTIONS_SQL),
    (ig.ingest_kyc_job, ig.INGEST_KYC_SQL),
    (ig.replace_date_partitions_job, ig.REPLACE_DATE_PARTITIONS_SQL),
    (ig.upsert_kyc_job, ig.UPSERT_KYC_SQL),
    (ig.bucket_transactions_by_account_job, ig.BUCKET_TRANSACTIONS_BY_ACCOUNT_SQL),
    (ig.apply_retention_job, ig.APPLY_RETENTION_SQL),
    (ig.validate_transactions_job, ig.VALIDATE_TRANSACTIONS_SQL),
    (ig.transaction_quality_report_job, ig.TRANSACTION_QUALITY_REPORT_SQL),
    (ig.missingness_report_job, ig.MISSINGNESS_REPORT_SQL),
    (ig.batch_contract_checks_job, ig.BATCH_CONTRACT_CHECKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_ingest_rerun_replaces_partitions(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="riskloom-ingest-")
    raw = read_transactions(spark, sf_dir)
    first = ig.ingest_transactions(raw, out).count()
    second = ig.ingest_transactions(raw, out).count()
    assert first == second == raw.select("transaction_id").distinct().count()
    counts = spark.read.text(f"{out}/counts").first()[0]
    assert '"removed"' in counts


def test_tokens_are_stable_and_hide_values(spark, sf_dir):
    a = ig.tokenize_pii_job(spark, sf_dir).orderBy("customer_id", "account_id", "kyc_date", "email").collect()
    b = ig.tokenize_pii_job(spark, sf_dir).orderBy("customer_id", "account_id", "kyc_date", "email").collect()
    assert a == b
    raw = {r["email"] for r in spark.read.parquet(f"{sf_dir}/kyc_records.parquet").select("email").collect()}
    assert not (raw - {None}) & {r["email"] for r in a}


def _band(expected, var):
    return 3 * math.sqrt(var) + 1


def test_samples_stay_in_bounds(spark, sf_dir):
    bronze = ig.load_bronze(spark, sf_dir)
    legit = bronze.where("is_fraud = 0").count()
    fraud = bronze.where("is_fraud = 1").count()
    strat = ig.stratified_fraud_sample_job(spark, sf_dir)
    kept_legit = strat.where("is_fraud = 0").count()
    assert strat.where("is_fraud = 1").count() == fraud
    assert abs(kept_legit - 0.1 * legit) <= _band(0.1 * legit, 0.09 * legit)
    hold = ig.holdout_accounts_job(spark, sf_dir)
    per_acct = hold.groupBy("account_id").agg({"holdout": "max"}).count()
    assert per_acct == hold.select("account_id", "holdout").distinct().count()
    accounts = hold.select("account_id").distinct().count()
    held = hold.where("holdout").select("account_id").distinct().count()
    assert abs(held - 0.1 * accounts) <= _band(0.1 * accounts, 0.09 * accounts)
    down = ig.downsample_negatives_job(spark, sf_dir)
    negs = down.where("is_fraud = 0").count()
    assert down.where("is_fraud = 1").count() == fraud
    assert abs(negs - min(legit, 10 * fraud)) <= 3 * math.sqrt(10 * fraud) + 1
    assert ig.sample_transactions_job(spark, sf_dir).count() == bronze.count()
