"""Scoring-decision and monitoring jobs over the score log, with DuckDB reference SQL where exact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import utc_date
from riskloom.operators import monitoring as mon
from riskloom.operators import scoring as sc
from riskloom.operators.cleaning import time_split
from riskloom.operators.evaluation import (average_precision, confusion_counts, first_scorings, fairness_audit)
from riskloom.plans.common import BRONZE_SQL, load_bronze, load_labelled_scores
from riskloom.plans.evaluation import LABELLED_CTE, banded_scores
from riskloom.sources.readers import read_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_log")


def decision_tiers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision tier of every served score."""
    return sc.decision_tiers(_log(spark, data_dir))


DECISION_TIERS_SQL = """SELECT score_id, transaction_id, risk_score,
  CASE WHEN risk_score IS NULL THEN 'fallback' WHEN risk_score >= 0.70 THEN 'decline'
       WHEN risk_score >= 0.50 THEN 'manual_review' WHEN risk_score >= 0.30 THEN 'questions'
       WHEN risk_score >= 0.15 THEN 'sms_check' ELSE 'approve' END AS tier
FROM score_log"""


def anomaly_guardrail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send to review what the model calls safe but the anomaly detector finds very unusual."""
    return sc.anomaly_guardrail(_log(spark, data_dir))


ANOMALY_GUARDRAIL_SQL = """SELECT score_id, transaction_id,
  coalesce(risk_score < 0.3 AND anomaly_score > 0.7, false) AS review
FROM score_log WHERE is_error = 0"""


def combine_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted ensemble: 0.8 model score plus 0.2 anomaly score."""
    return sc.combine_scores(_log(spark, data_dir))


COMBINE_SCORES_SQL = """SELECT score_id, 0.8 * risk_score + 0.2 * anomaly_score AS combined
FROM score_log WHERE is_error = 0"""


def weekly_review_queue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week, the 500 predictions closest to the 0.5 threshold."""
    return sc.weekly_review_queue(first_scorings(_log(spark, data_dir)))


FIRST_SCORINGS_SQL = """
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY scored_at, score_id) AS rn
                          FROM score_log WHERE is_error = 0) WHERE rn = 1)"""

WEEKLY_REVIEW_QUEUE_SQL = f"""WITH {FIRST_SCORINGS_SQL},
r AS (SELECT CAST(date_trunc('week', scored_at) AS DATE) AS week_start, transaction_id, risk_score,
             row_number() OVER (PARTITION BY date_trunc('week', scored_at)
                                ORDER BY abs(risk_score - 0.5) ASC NULLS LAST, transaction_id) AS rank
      FROM firsts)
SELECT week_start, rank::INT AS rank, transaction_id, risk_score FROM r WHERE rank <= 500"""


def review_operations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyst review metrics per alert type and overall."""
    return sc.review_operations(read_table(spark, data_dir, "review_cases"))


REVIEW_OPERATIONS_SQL = """SELECT alert_type, count(*)::BIGINT AS cases, count(closed_at)::BIGINT AS closed,
  avg(CASE WHEN closed_at IS NOT NULL THEN (epoch_us(closed_at) - epoch_us(opened_at)) / 3.6e9 END) AS mean_hours_to_decision,
  avg(escalated::DOUBLE) AS escalation_rate, avg(appealed::DOUBLE) AS appeal_rate,
  avg(CASE WHEN appealed = 1 THEN upheld::DOUBLE END) AS upheld_rate,
  count_if(decision = 'legit')::DOUBLE / nullif(count(decision), 0) AS false_alarm_rate,
  avg(review_cost) AS cost_per_review
FROM review_cases GROUP BY ROLLUP (alert_type)"""


def label_leakage_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of confirmed labels by source and how model-sourced labels track the served score."""
    return sc.label_leakage_audit(read_table(spark, data_dir, "fraud_labels"), first_scorings(_log(spark, data_dir)))


LABEL_LEAKAGE_AUDIT_SQL = f"""WITH {FIRST_SCORINGS_SQL},
j AS (SELECT coalesce(l.source, 'unknown') AS source, l.label::DOUBLE AS label, f.risk_score
      FROM fraud_labels l LEFT JOIN firsts f ON l.transaction_id = f.transaction_id),
p AS (SELECT *, label IS NOT NULL AND risk_score IS NOT NULL AS both_ok FROM j)
SELECT source, count(*)::BIGINT AS labels, count(*)::DOUBLE / (SELECT count(*) FROM fraud_labels) AS share,
       avg(label) AS fraud_share,
       CASE WHEN count_if(both_ok) >= 2 AND stddev_pop(CASE WHEN both_ok THEN label END) > 0
                 AND stddev_pop(CASE WHEN both_ok THEN risk_score END) > 0
            THEN covar_pop(CASE WHEN both_ok THEN label END, CASE WHEN both_ok THEN risk_score END)
                 / (stddev_pop(CASE WHEN both_ok THEN label END) * stddev_pop(CASE WHEN both_ok THEN risk_score END)) END
         AS score_corr
FROM p GROUP BY source"""


def class_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class weights of the training period: positives weigh negatives over positives."""
    train = time_split(load_bronze(spark, data_dir, [])).where(F.col("split") == "train")
    return sc.class_weights(train)


CLASS_WEIGHTS_SQL = f"""WITH {BRONZE_SQL},
c AS (SELECT is_fraud::INT AS label, count(*)::BIGINT AS rows FROM bronze
      WHERE event_date <= DATE '2023-09-30' AND is_fraud IS NOT NULL GROUP BY 1)
SELECT label, rows, CASE WHEN label = 1 THEN (SELECT coalesce(max(rows), 0) FROM c WHERE label = 0)::DOUBLE / rows
                         ELSE 1.0 END AS weight FROM c"""


def canary_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canary against current model from 2023-10-01 with rollback advice."""
    since = F.col("scored_at") >= F.lit("2023-10-01").cast("timestamp")
    log = _log(spark, data_dir).where(since)
    labelled = load_labelled_scores(spark, data_dir).where(since)
    return mon.canary_comparison(log, labelled)


CANARY_COMPARISON_SQL = f"""WITH {LABELLED_CTE},
log AS (SELECT * FROM score_log WHERE scored_at >= TIMESTAMPTZ '2023-10-01 00:00:00+00'),
p99 AS (SELECT model_version, min(latency_ms) AS p99_latency FROM (
          SELECT model_version, latency_ms, cume_dist() OVER (PARTITION BY model_version ORDER BY latency_ms) AS cd
          FROM log) WHERE cd >= 0.99 GROUP BY 1),
per AS (SELECT model_version, count(*)::BIGINT AS rows, avg(is_error::DOUBLE) AS error_rate,
               count_if(is_error = 0 AND risk_score >= 0.5)::DOUBLE / nullif(count_if(is_error = 0), 0) AS flag_rate
        FROM log GROUP BY 1),
fa AS (SELECT model_version, avg(CASE WHEN risk_score >= 0.5 THEN 1.0 ELSE 0.0 END) AS false_alarm_rate
       FROM labelled WHERE label = 0 AND scored_at >= TIMESTAMPTZ '2023-10-01 00:00:00+00' GROUP BY 1),
t AS (SELECT per.*, p99.p99_latency::INT AS p99_latency, fa.false_alarm_rate
      FROM per JOIN p99 USING (model_version) LEFT JOIN fa USING (model_version)),
b AS (SELECT flag_rate AS bf, false_alarm_rate AS bfa FROM t WHERE model_version = 'gbt-1.3')
SELECT model_version, rows, error_rate, p99_latency, flag_rate, false_alarm_rate,
       CASE WHEN model_version = 'gbt-1.4' THEN coalesce(abs(flag_rate - bf) > 0.05 OR p99_latency > 100
            OR error_rate > 0.01 OR false_alarm_rate > 1.2 * bfa, false) END AS rollback
FROM t LEFT JOIN b ON true"""


def alert_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily warning and critical alerts of the scoring service."""
    return mon.alert_table(_log(spark, data_dir))


ALERT_TABLE_SQL = """WITH d AS (SELECT CAST(scored_at AS DATE) AS alert_date, latency_ms, is_error, risk_score FROM score_log),
p99 AS (SELECT alert_date, min(latency_ms)::DOUBLE AS latency_p99 FROM (
          SELECT alert_date, latency_ms, cume_dist() OVER (PARTITION BY alert_date ORDER BY latency_ms) AS cd FROM d)
        WHERE cd >= 0.99 GROUP BY 1),
per AS (SELECT alert_date, avg(is_error::DOUBLE) AS error_rate, avg((risk_score IS NULL)::INT::DOUBLE) AS null_rate,
               count_if(risk_score >= 0.5) AS flagged, count(risk_score) AS scored FROM d GROUP BY 1),
t AS (SELECT per.*, p99.latency_p99, flagged::DOUBLE / nullif(scored, 0) AS flag_rate,
             row_number() OVER (ORDER BY alert_date) AS n FROM per JOIN p99 USING (alert_date)),
b AS (SELECT sum(flagged)::DOUBLE / nullif(sum(scored), 0) AS base FROM t WHERE n <= 30),
a AS (SELECT alert_date, 'latency_p99' AS metric, latency_p99 AS value,
             CASE WHEN latency_p99 > 100 THEN 'critical' WHEN latency_p99 > 50 THEN 'warning' END AS level FROM t
      UNION ALL SELECT alert_date, 'error_rate', error_rate,
             CASE WHEN error_rate > 0.05 THEN 'critical' WHEN error_rate > 0.01 THEN 'warning' END FROM t
      UNION ALL SELECT alert_date, 'flag_rate', flag_rate,
             CASE WHEN base > 0 AND abs(flag_rate - base) / base > 0.2 THEN 'warning' END FROM t, b
      UNION ALL SELECT alert_date, 'null_rate', null_rate, CASE WHEN null_rate > 0.05 THEN 'critical' END FROM t)
SELECT alert_date, metric, value, level FROM a WHERE level IS NOT NULL"""


# Reference SQL for PSI over a CTE l(column_name, side, value) with sides 'e' (expected) and 'a' (actual).
PSI_CTES = """cuts AS (SELECT column_name, quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS cuts
         FROM l WHERE side = 'e' AND value IS NOT NULL GROUP BY 1),
b AS (SELECT l.column_name, side, len(list_filter(cuts, lambda c: c <= value)) AS bucket
      FROM l JOIN cuts USING (column_name) WHERE value IS NOT NULL),
cnt AS (SELECT column_name, bucket, count_if(side = 'e') AS e_n, count_if(side = 'a') AS a_n FROM b GROUP BY 1, 2),
sh AS (SELECT *, e_n / sum(e_n) OVER (PARTITION BY column_name) AS e,
              a_n / sum(a_n) OVER (PARTITION BY column_name) AS a FROM cnt),
psi_out AS (SELECT column_name, sum(e_n)::BIGINT AS expected_rows, sum(a_n)::BIGINT AS actual_rows,
                   sum((a - greatest(e, 1e-10)) * ln(a / greatest(e, 1e-10) + 1e-10)) AS psi
            FROM sh GROUP BY 1)"""


def psi_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of served risk score, anomaly score and latency: first scoring quarter against December."""
    log = _log(spark, data_dir).where((F.col("is_error") == 0) & (F.col("model_version") == "gbt-1.3"))
    d = utc_date("scored_at")
    side = (F.when(d.between(F.lit("2023-07-01").cast("date"), F.lit("2023-09-30").cast("date")), "e")
            .when(d.between(F.lit("2023-12-01").cast("date"), F.lit("2023-12-31").cast("date")), "a"))
    sided = log.withColumn("side", side).where(F.col("side").isNotNull())
    cols = ["risk_score", "anomaly_score", "latency_ms"]
    long = sided.select("side", F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                             F.col(c).cast("double").alias("value")) for c in cols]))
                        .alias("v")).select("side", "v.column_name", "v.value")
    return mon.psi(long.where(F.col("side") == "e").drop("side"), long.where(F.col("side") == "a").drop("side"),
                   ["column_name"])


PSI_DRIFT_SQL = """WITH base AS (SELECT *, CASE WHEN CAST(scored_at AS DATE) BETWEEN DATE '2023-07-01' AND DATE '2023-09-30' THEN 'e'
                          WHEN CAST(scored_at AS DATE) BETWEEN DATE '2023-12-01' AND DATE '2023-12-31' THEN 'a' END AS side
              FROM score_log WHERE is_error = 0 AND model_version = 'gbt-1.3'),
l AS (SELECT 'risk_score' AS column_name, side, risk_score::DOUBLE AS value FROM base WHERE side IS NOT NULL
      UNION ALL SELECT 'anomaly_score', side, anomaly_score::DOUBLE FROM base WHERE side IS NOT NULL
      UNION ALL SELECT 'latency_ms', side, latency_ms::DOUBLE FROM base WHERE side IS NOT NULL),
""" + PSI_CTES + """
SELECT * FROM psi_out"""


def serving_skew_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of amounts served in the last 24 hours against the training period; alert above 0.2."""
    bronze = load_bronze(spark, data_dir)
    log = _log(spark, data_dir)
    latest = log.select(F.max("scored_at")).scalar()
    recent = (log.where((F.col("scored_at") >= latest - F.expr("INTERVAL 24 HOURS")) & (F.col("scored_at") <= latest))
              .select("transaction_id").distinct())
    expected = time_split(bronze).where(F.col("split") == "train").select(F.col("amount").alias("value"))
    actual = bronze.join(recent, "transaction_id", "left_semi").select(F.lit(0).alias("_g"), F.col("amount").alias("value"))
    out = mon.psi(expected, actual, ["_g"])
    return out.select("expected_rows", "actual_rows", "psi", (F.col("psi") > 0.2).alias("alert"))


SERVING_SKEW_SQL = f"""WITH {BRONZE_SQL},
mx AS (SELECT max(scored_at) AS m FROM score_log),
recent AS (SELECT DISTINCT transaction_id FROM score_log, mx WHERE scored_at >= m - INTERVAL 24 HOUR AND scored_at <= m),
l AS (SELECT 'amount' AS column_name, 'e' AS side, amount AS value FROM bronze WHERE event_date <= DATE '2023-09-30'
      UNION ALL SELECT 'amount', 'a', amount FROM bronze WHERE transaction_id IN (SELECT transaction_id FROM recent)),
{PSI_CTES}
SELECT expected_rows, actual_rows, psi, psi > 0.2 AS alert FROM psi_out"""


def ks_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kolmogorov-Smirnov test of amounts: January-June against October-December."""
    bronze = load_bronze(spark, data_dir, [])
    d = F.col("event_date")
    side = (F.when(d.between(F.lit("2023-01-01").cast("date"), F.lit("2023-06-30").cast("date")), "expected")
            .when(d.between(F.lit("2023-10-01").cast("date"), F.lit("2023-12-31").cast("date")), "actual"))
    long = bronze.select(side.alias("side"), F.col("amount").alias("value")).where(F.col("side").isNotNull())
    return mon.ks_test(long)


KS_DRIFT_SQL = f"""WITH {BRONZE_SQL},
v AS (SELECT amount AS value, CASE WHEN event_date BETWEEN DATE '2023-01-01' AND DATE '2023-06-30' THEN 'e'
                                  WHEN event_date BETWEEN DATE '2023-10-01' AND DATE '2023-12-31' THEN 'a' END AS side
      FROM bronze WHERE amount IS NOT NULL),
per AS (SELECT value, count_if(side = 'e') AS e, count_if(side = 'a') AS a FROM v WHERE side IS NOT NULL GROUP BY 1),
c AS (SELECT sum(e) OVER (ORDER BY value) AS ce, sum(a) OVER (ORDER BY value) AS ca,
             sum(e) OVER () AS n, sum(a) OVER () AS m FROM per),
s AS (SELECT max(n)::BIGINT AS n_expected, max(m)::BIGINT AS n_actual, max(abs(ce / n - ca / m)) AS statistic FROM c),
q AS (SELECT *, sqrt(n_expected * n_actual / (n_expected + n_actual)::DOUBLE) * statistic AS lam FROM s),
p AS (SELECT *, least(1.0, greatest(0.0, CASE WHEN lam <= 0 THEN 1.0
         WHEN lam < 1.0 THEN 1 - sqrt(2 * pi()) / lam * list_sum(list_transform(range(1, 101),
                               lambda k: exp(-((2 * k - 1) ^ 2) * (pi() ^ 2) / (8 * lam * lam))))
         ELSE list_sum(list_transform(range(1, 101), lambda k: 2 * ((-1.0) ^ (k - 1)) * exp(-2.0 * k * k * lam * lam))) END))
         AS p_value FROM q)
SELECT n_expected, n_actual, statistic, p_value, p_value < 0.05 AS drift FROM p"""


def concept_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the last 7 days against the first 30 days of 'gbt-1.3' scoring."""
    labelled = load_labelled_scores(spark, data_dir).where(F.col("model_version") == "gbt-1.3")
    return mon.concept_drift(labelled, "2023-07-01", "2023-07-30", 7)


CONCEPT_DRIFT_SQL = f"""WITH {LABELLED_CTE},
v AS (SELECT *, CAST(scored_at AS DATE) AS d FROM labelled WHERE model_version = 'gbt-1.3'),
last AS (SELECT max(d) AS ld FROM v),
p AS (SELECT v.*, CASE WHEN d BETWEEN DATE '2023-07-01' AND DATE '2023-07-30' THEN 'baseline'
                       WHEN d > ld - 7 THEN 'recent' END AS period FROM v, last),
auc AS (SELECT a.period, sum(CASE WHEN a.risk_score > b.risk_score THEN 1.0 WHEN a.risk_score = b.risk_score THEN 0.5
                                  ELSE 0.0 END) / (max(np.np)::DOUBLE * max(np.nn)) AS auc
        FROM p a JOIN p b ON a.period = b.period AND a.label = 1 AND b.label <> 1
        JOIN (SELECT period, count_if(label = 1) AS np, count_if(label <> 1) AS nn FROM p GROUP BY 1) np
          ON np.period = a.period
        WHERE a.period IS NOT NULL GROUP BY 1),
w AS (SELECT max(CASE WHEN period = 'baseline' THEN auc END) AS baseline_auc,
             max(CASE WHEN period = 'recent' THEN auc END) AS recent_auc FROM auc)
SELECT baseline_auc, recent_auc, baseline_auc - recent_auc AS drop,
       coalesce(baseline_auc - recent_auc > 0.05, false) AS drift FROM w"""


def retrain_triggers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly retraining triggers for 'gbt-1.3' with a breaker after five firings in a row."""
    labelled = load_labelled_scores(spark, data_dir, with_amount=True).where(F.col("model_version") == "gbt-1.3")
    return mon.retrain_triggers(labelled)


def shadow_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against confirmed fraud rate per week, with a 14-day label delay."""
    return mon.shadow_comparison(first_scorings(_log(spark, data_dir)), load_bronze(spark, data_dir, []),
                                 read_table(spark, data_dir, "fraud_labels"))


SHADOW_COMPARISON_SQL = f"""WITH {BRONZE_SQL},{FIRST_SCORINGS_SQL},
hit AS (SELECT DISTINCT b.transaction_id FROM bronze b JOIN fraud_labels l ON b.transaction_id = l.transaction_id
        WHERE l.label = 1 AND l.confirmed_at >= b.event_time AND l.confirmed_at <= b.event_time + INTERVAL 14 DAY),
r AS (SELECT CAST(date_trunc('week', f.scored_at) AS DATE) AS week_start, f.risk_score,
             CASE WHEN h.transaction_id IS NOT NULL THEN 1.0 ELSE 0.0 END AS c
      FROM firsts f LEFT JOIN hit h ON f.transaction_id = h.transaction_id),
w AS (SELECT week_start, count(*)::BIGINT AS rows, avg(risk_score) AS predicted_rate, avg(c) AS confirmed_rate FROM r GROUP BY 1)
SELECT week_start, rows, predicted_rate, confirmed_rate, predicted_rate - confirmed_rate AS gap,
       CAST(week_start + 21 AS TIMESTAMPTZ) <= (SELECT max(confirmed_at) FROM fraud_labels) AS complete
FROM w"""


def feature_leakage_audit(bronze: DataFrame, computed: dict[str, DataFrame]) -> DataFrame:
    """How many transactions would see an account feature computed after they happened.

    ``computed`` maps feature names to (account_id, at), the times of the rows that a feature is made from;
    the latest counts. One row for each feature.
    """
    latest = None
    for name, rows in computed.items():
        one = rows.groupBy("account_id").agg(F.max("at").alias("computed_at")).select(F.lit(name).alias("feature"), "*")
        latest = one if latest is None else latest.unionByName(one)
    seen = bronze.select("account_id", "event_time").join(latest.dropna(subset=["computed_at"]), "account_id")
    counts = seen.groupBy("feature").agg(F.count(F.lit(1)).alias("rows"),
                                         F.count_if(F.col("computed_at") > F.col("event_time")).alias("leaking"))
    names = bronze.sparkSession.createDataFrame([(name,) for name in computed], "feature string")
    every = names.join(counts, "feature", "left").fillna(0, ["rows", "leaking"])
    return every.withColumn("leak_share", F.try_divide("leaking", "rows")).withColumn("passed", F.col("leaking") == 0)


def feature_leakage_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check before training: which account features, looked up as they stand now, would leak the future."""
    bronze = load_bronze(spark, data_dir)
    fraud = read_table(spark, data_dir, "fraud_labels").where("label = 1").select("transaction_id", "confirmed_at")
    return feature_leakage_audit(bronze, {
        "kyc": read_table(spark, data_dir, "kyc_records").select("account_id", F.col("kyc_date").cast("timestamp").alias("at")),
        "served_score": read_table(spark, data_dir, "score_log").where("risk_score is not null").select(
            "account_id", F.col("scored_at").alias("at")),
        "confirmed_fraud": bronze.select("transaction_id", "account_id").join(fraud, "transaction_id").select(
            "account_id", F.col("confirmed_at").alias("at"))})


FEATURE_LEAKAGE_AUDIT_SQL = f"""WITH {BRONZE_SQL},
times AS (
  SELECT 'kyc' AS feature, account_id, CAST(kyc_date AS TIMESTAMP) AT TIME ZONE 'UTC' AS made_at FROM kyc_records
  UNION ALL SELECT 'served_score', account_id, scored_at FROM score_log WHERE risk_score IS NOT NULL
  UNION ALL SELECT 'confirmed_fraud', b.account_id, l.confirmed_at FROM bronze b JOIN fraud_labels l USING (transaction_id) WHERE l.label = 1),
latest AS (SELECT feature, account_id, max(made_at) AS computed_at FROM times WHERE made_at IS NOT NULL GROUP BY ALL),
counts AS (SELECT feature, count(*) AS rows, count_if(computed_at > event_time)::BIGINT AS leaking FROM bronze JOIN latest USING (account_id) GROUP BY 1)
SELECT feature, coalesce(rows, 0)::BIGINT AS rows, coalesce(leaking, 0)::BIGINT AS leaking, leaking / nullif(rows, 0) AS leak_share,
       coalesce(leaking, 0) = 0 AS passed
FROM (VALUES ('kyc'), ('served_score'), ('confirmed_fraud')) f(feature) LEFT JOIN counts USING (feature)"""


def release_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest gate: may the candidate 'gbt-1.4' replace 'gbt-1.3'?"""
    since = F.col("scored_at") >= F.lit("2023-10-01").cast("timestamp")
    labelled = load_labelled_scores(spark, data_dir).where(since)
    return release_gate(labelled, banded_scores(spark, data_dir).where(since))


def release_gate(labelled: DataFrame, banded: DataFrame, candidate: str = "gbt-1.4", baseline: str = "gbt-1.3",
                 threshold: float = 0.5) -> DataFrame:
    """Checks of a candidate version against limits; the 'release' row passes when all pass."""
    aps = average_precision(labelled)
    conf = confusion_counts(labelled, threshold)
    fair = fairness_audit(banded.where(F.col("model_version") == candidate))
    ref = labelled.where(F.col("model_version") == baseline).select(F.col("risk_score").alias("value"))
    cand = labelled.where(F.col("model_version") == candidate).select(F.lit(0).alias("_g"),
                                                                      F.col("risk_score").alias("value"))
    psis = mon.psi(ref, cand, ["_g"])
    cand_ap = aps.where(F.col("model_version") == candidate).select("ap").scalar()
    base_ap = aps.where(F.col("model_version") == baseline).select("ap").scalar()
    c = conf.where(F.col("model_version") == candidate)
    recall = c.select(F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).alias("r")).scalar()
    precision = c.select(F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).alias("p")).scalar()
    fair_ok = fair.select(F.min(F.coalesce(F.col("impact_pass") & F.col("tpr_pass"), F.lit(False)).cast("double"))).scalar()
    psi_v = psis.select("psi").scalar()
    def check(name, value, limit, passed):
        return F.struct(F.lit(name).alias("check"), value.cast("double").alias("value"),
                        F.lit(limit).cast("double").alias("limit"), passed.alias("passed"))

    fair_v = F.coalesce(fair_ok, F.lit(0.0))
    rows = F.array(
        check("pr_auc_min", cand_ap, 0.68, cand_ap >= 0.68),
        check("pr_auc_gain", cand_ap - base_ap, 0.02, (cand_ap - base_ap) >= 0.02),
        check("recall_min", recall, 0.65, recall >= 0.65),
        check("precision_min", precision, 0.10, precision >= 0.10),
        check("fairness", fair_v, 1.0, fair_v >= 1.0),
        check("psi", psi_v, 0.1, psi_v < 0.1))
    checks = labelled.sparkSession.range(1).select(F.explode(rows).alias("r")).select("r.*")
    checks = checks.withColumn("passed", F.coalesce(F.col("passed"), F.lit(False)))
    release = checks.agg(F.lit("release").alias("check"), F.lit(None).cast("double").alias("value"),
                         F.lit(None).cast("double").alias("limit"), F.min(F.col("passed")).alias("passed"))
    return checks.unionByName(release)
