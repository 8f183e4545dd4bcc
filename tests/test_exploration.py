"""Exploration jobs against their DuckDB reference SQL, on the regular and the odd tables."""

import pytest

from riskloom.plans import exploration as ex
from tests.oracle import assert_same

CASES = [
    (ex.daily_fraud_job, ex.DAILY_FRAUD_SQL),
    (ex.label_distribution_job, ex.LABEL_DISTRIBUTION_SQL),
    (ex.weekday_fraud_job, ex.WEEKDAY_FRAUD_SQL),
    (ex.hourly_fraud_job, ex.HOURLY_FRAUD_SQL),
    (ex.amount_bands_job, ex.AMOUNT_BANDS_SQL),
    (ex.shared_devices_job, ex.SHARED_DEVICES_SQL),
    (ex.device_reuse_summary_job, ex.DEVICE_REUSE_SUMMARY_SQL),
    (ex.top_shared_devices_job, ex.TOP_SHARED_DEVICES_SQL),
    (ex.merchant_frequency_job, ex.MERCHANT_FREQUENCY_SQL),
    (ex.subnet_clusters_job, ex.SUBNET_CLUSTERS_SQL),
    (ex.time_split_job, ex.TIME_SPLIT_SQL),
    (ex.rolling_month_folds_job, ex.ROLLING_MONTH_FOLDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_amount_summary_percentiles_are_data_values_within_rank_error(spark, sf_dir):
    row = ex.amount_summary_job(spark, sf_dir).first()
    amounts = sorted(r[0] for r in ex.load_bronze(spark, sf_dir).where("amount is not null").select("amount").collect())
    n = len(amounts)
    for p, v in [(0.5, row["median"]), (0.95, row["p95"]), (0.99, row["p99"])]:
        assert v in amounts
        lo, hi = amounts.index(v), n - 1 - amounts[::-1].index(v)
        target = p * n
        assert lo - 0.01 * n <= target <= hi + 1 + 0.01 * n
    assert row["min_amount"] == amounts[0] and row["max_amount"] == amounts[-1]


def test_daily_report_reads_only_the_columns_it_needs(spark, sf_dir, capsys):
    ex.daily_fraud_job(spark, sf_dir).explain("formatted")
    read = [line for line in capsys.readouterr().out.splitlines() if "ReadSchema" in line]
    assert len(read) == 1
    assert read[0].count(":") - 1 == 5, read  # name:type for each column, and one colon after the label
