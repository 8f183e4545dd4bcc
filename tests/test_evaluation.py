"""Evaluation jobs against DuckDB reference SQL, and laws of the bootstrap and A/B jobs."""

import pytest

from riskloom.plans import evaluation as ev
from tests.oracle import assert_same

CASES = [
    (ev.confusion_counts_job, ev.CONFUSION_COUNTS_SQL),
    (ev.roc_auc_by_version_job, ev.ROC_AUC_SQL),
    (ev.average_precision_job, ev.AVERAGE_PRECISION_SQL),
    (ev.recall_at_precision_job, ev.RECALL_AT_PRECISION_SQL),
    (ev.business_cost_job, ev.BUSINESS_COST_SQL),
    (ev.best_threshold_job, ev.BEST_THRESHOLD_SQL),
    (ev.threshold_metrics_job, ev.THRESHOLD_METRICS_SQL),
    (ev.precision_at_k_job, ev.PRECISION_AT_K_SQL),
    (ev.fairness_audit_job, ev.FAIRNESS_AUDIT_SQL),
    (ev.group_thresholds_job, ev.GROUP_THRESHOLDS_SQL),
    (ev.fairness_weights_job, ev.FAIRNESS_WEIGHTS_SQL),
    (ev.business_impact_job, ev.BUSINESS_IMPACT_SQL),
    (ev.focal_weights_job, ev.FOCAL_WEIGHTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_bootstrap_interval_brackets_point(spark, sf_dir):
    row = ev.bootstrap_pr_auc_job(spark, sf_dir).first()
    assert row["resamples"] == 1000
    assert abs(row["mean"] - row["point"]) <= 0.02
    assert row["ci_low"] <= row["point"] <= row["ci_high"]
    assert row["std"] > 0


def test_ab_test_rows(spark, sf_dir):
    rows = {r["arm"]: r for r in ev.ab_test_job(spark, sf_dir).collect()}
    assert set(rows) == {"gbt-1.3", "gbt-1.4"}
    for r in rows.values():
        assert r["caught"] + r["false_alarms"] <= r["total"]
        assert 0 <= r["p_value"] <= 1
    assert rows["gbt-1.3"]["lift"] == rows["gbt-1.4"]["lift"]
