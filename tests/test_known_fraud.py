"""Jobs on confirmed fraud, arriving columns and missed fraud against reference SQL, and their laws."""

import pytest
from pyspark.sql import functions as F

from riskloom.operators.features import confirmed_fraud_history
from riskloom.operators.identity import onboarding_risk
from riskloom.plans import evaluation as ep
from riskloom.plans import features as fp
from riskloom.plans import ingest as ig
from riskloom.plans.common import load_bronze
from riskloom.sources.readers import read_kyc, read_table
from tests.oracle import assert_same

JOBS = {
    "confirmed_fraud_history": (fp.confirmed_fraud_history_job, fp.CONFIRMED_FRAUD_HISTORY_SQL),
    "onboarding_risk": (fp.onboarding_risk_job, fp.ONBOARDING_RISK_SQL),
    "evolve_bronze_schema": (ig.evolve_bronze_schema_job, ig.EVOLVE_BRONZE_SCHEMA_SQL),
    "missed_fraud_segments": (ep.missed_fraud_segments_job, ep.MISSED_FRAUD_SEGMENTS_SQL),
}


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name):
    job, sql = JOBS[name]
    assert_same(job(spark, request.getfixturevalue(folder)), sql, request.getfixturevalue(folder))


def test_nothing_later_changes_a_result(spark, sf_dir):
    bronze, kyc, labels = load_bronze(spark, sf_dir), read_kyc(spark, sf_dir), read_table(spark, sf_dir, "fraud_labels")
    cut = F.lit("2023-08-01 00:00:00").cast("timestamp")
    earlier, known = bronze.where(F.col("event_time") < cut), labels.where(F.col("confirmed_at") < cut)
    ids = earlier.select("transaction_id")
    for full, part in ((confirmed_fraud_history(bronze, labels), confirmed_fraud_history(earlier, known)),
                       (onboarding_risk(bronze, kyc, labels), onboarding_risk(earlier, kyc, known))):
        assert part.count() > 0
        assert part.exceptAll(full.join(ids, "transaction_id", "left_semi").select(*part.columns)).isEmpty()
