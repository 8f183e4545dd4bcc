"""Scoring-decision and monitoring jobs against DuckDB reference SQL, plus laws of the others."""

import pytest

from riskloom.plans import monitoring as mo
from tests.oracle import assert_same

CASES = [
    (mo.decision_tiers_job, mo.DECISION_TIERS_SQL),
    (mo.anomaly_guardrail_job, mo.ANOMALY_GUARDRAIL_SQL),
    (mo.combine_scores_job, mo.COMBINE_SCORES_SQL),
    (mo.weekly_review_queue_job, mo.WEEKLY_REVIEW_QUEUE_SQL),
    (mo.review_operations_job, mo.REVIEW_OPERATIONS_SQL),
    (mo.label_leakage_audit_job, mo.LABEL_LEAKAGE_AUDIT_SQL),
    (mo.class_weights_job, mo.CLASS_WEIGHTS_SQL),
    (mo.canary_comparison_job, mo.CANARY_COMPARISON_SQL),
    (mo.alert_table_job, mo.ALERT_TABLE_SQL),
    (mo.psi_drift_job, mo.PSI_DRIFT_SQL),
    (mo.serving_skew_job, mo.SERVING_SKEW_SQL),
    (mo.ks_drift_job, mo.KS_DRIFT_SQL),
    (mo.concept_drift_job, mo.CONCEPT_DRIFT_SQL),
    (mo.shadow_comparison_job, mo.SHADOW_COMPARISON_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_retrain_triggers_streaks(spark, sf_dir):
    rows = sorted(mo.retrain_triggers_job(spark, sf_dir).collect(), key=lambda r: r["week_start"])
    assert rows
    streak = 0
    for r in rows:
        assert r["triggers"] == sorted(r["triggers"])
        assert r["fired"] == bool(r["triggers"])
        streak = streak + 1 if r["fired"] else 0
        assert r["streak"] == streak
        assert r["breaker"] == (streak >= 5)
    assert abs(rows[0]["psi"]) < 1e-9


def test_release_gate_rows(spark, sf_dir):
    rows = {r["check"]: r for r in mo.release_gate_job(spark, sf_dir).collect()}
    assert set(rows) == {"pr_auc_min", "pr_auc_gain", "recall_min", "precision_min", "fairness", "psi", "release"}
    assert rows["release"]["passed"] == all(r["passed"] for k, r in rows.items() if k != "release")
