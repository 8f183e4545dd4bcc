"""Evaluation jobs over served scores joined to bronze labels, each with DuckDB reference SQL
where the result is exact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import utc_date
from riskloom.operators import evaluation as ev
from riskloom.operators.cleaning import account_kyc
from riskloom.plans.common import BRONZE_SQL, LABELLED_SQL, SILVER_KYC_SQL, load_bronze, load_labelled_scores, \
    load_silver_kyc

LABELLED_CTE = f"{BRONZE_SQL},{LABELLED_SQL}"


def confusion_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and accuracy of served scores at 0.5 per model version."""
    return ev.confusion_counts(load_labelled_scores(spark, data_dir))


CONFUSION_COUNTS_SQL = f"""WITH {LABELLED_CTE}
SELECT model_version, count(*)::BIGINT AS rows,
       count_if(risk_score >= 0.5 AND label = 1)::BIGINT AS tp, count_if(risk_score >= 0.5 AND label <> 1)::BIGINT AS fp,
       count_if(risk_score < 0.5 AND label <> 1)::BIGINT AS tn, count_if(risk_score < 0.5 AND label = 1)::BIGINT AS fn,
       (count_if(risk_score >= 0.5 AND label = 1) + count_if(risk_score < 0.5 AND label <> 1))::DOUBLE / count(*) AS accuracy
FROM labelled GROUP BY model_version"""


def roc_auc_by_version_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of served scores per model version."""
    return ev.roc_auc(load_labelled_scores(spark, data_dir))


# Pairwise definition: the share of (positive, negative) pairs ordered correctly, ties half.
ROC_AUC_SQL = f"""WITH {LABELLED_CTE},
v AS (SELECT model_version, count_if(label = 1)::BIGINT AS positives, count_if(label <> 1)::BIGINT AS negatives
      FROM labelled GROUP BY 1),
pairs AS (SELECT p.model_version, sum(CASE WHEN p.risk_score > n.risk_score THEN 1.0
                                           WHEN p.risk_score = n.risk_score THEN 0.5 ELSE 0.0 END) AS wins
          FROM labelled p JOIN labelled n ON p.model_version = n.model_version AND p.label = 1 AND n.label <> 1
          GROUP BY 1)
SELECT v.model_version, positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0 THEN wins / (positives::DOUBLE * negatives) END AS auc
FROM v LEFT JOIN pairs USING (model_version)"""

AP_CURVE_SQL = """
per AS (SELECT model_version AS g, risk_score, count_if(label = 1) AS pos, count_if(label <> 1) AS neg
        FROM {src} GROUP BY 1, 2),
cum AS (SELECT *, sum(pos) OVER (PARTITION BY g ORDER BY risk_score DESC) AS cum_pos,
               sum(neg) OVER (PARTITION BY g ORDER BY risk_score DESC) AS cum_neg,
               sum(pos) OVER (PARTITION BY g) AS P FROM per)"""


def average_precision_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """PR-AUC of served scores as average precision per model version."""
    return ev.average_precision(load_labelled_scores(spark, data_dir))


AVERAGE_PRECISION_SQL = f"""WITH {LABELLED_CTE},{AP_CURVE_SQL.format(src="labelled")}
SELECT g AS model_version, max(P)::BIGINT AS positives,
       CASE WHEN max(P) > 0 THEN sum(pos / P * cum_pos / (cum_pos + cum_neg)) END AS ap
FROM cum GROUP BY g"""


def recall_at_precision_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best recall attainable while precision stays at or above 95%, per model version."""
    return ev.recall_at_precision(load_labelled_scores(spark, data_dir))


RECALL_AT_PRECISION_SQL = f"""WITH {LABELLED_CTE},{AP_CURVE_SQL.format(src="labelled")},
ok AS (SELECT g, risk_score, cum_pos / (cum_pos + cum_neg) AS precision, cum_pos / P AS recall,
              row_number() OVER (PARTITION BY g ORDER BY cum_pos / P DESC, risk_score DESC) AS rn
       FROM cum WHERE P > 0 AND cum_pos / (cum_pos + cum_neg) >= 0.95)
SELECT v.model_version, ok.risk_score AS threshold, ok.precision, ok.recall
FROM (SELECT DISTINCT model_version FROM labelled) v LEFT JOIN ok ON ok.g = v.model_version AND ok.rn = 1"""


def business_cost_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of served decisions at 0.5: missed fraud, false alarms and reviewed fraud."""
    return ev.business_cost(load_labelled_scores(spark, data_dir))


BUSINESS_COST_SQL = f"""WITH {LABELLED_CTE},
c AS (SELECT model_version, count(*) AS n, count_if(risk_score >= 0.5 AND label = 1)::BIGINT AS tp,
             count_if(risk_score >= 0.5 AND label <> 1)::BIGINT AS fp, count_if(risk_score < 0.5 AND label = 1)::BIGINT AS fn
      FROM labelled GROUP BY 1)
SELECT model_version, tp, fp, fn, (2500.0 * fn + 15.0 * fp + 8.0 * tp)::DOUBLE AS cost,
       (2500.0 * fn + 15.0 * fp + 8.0 * tp) / n AS cost_per_txn
FROM c"""


def best_threshold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cheapest of 100 evenly spaced thresholds per model version."""
    return ev.best_threshold(load_labelled_scores(spark, data_dir))


BEST_THRESHOLD_SQL = f"""WITH {LABELLED_CTE},
t AS (SELECT round(0.01 + range * 0.98 / 99, 12) AS threshold FROM range(0, 100)),
c AS (SELECT model_version, threshold, count_if(risk_score >= threshold AND label = 1)::BIGINT AS tp,
             count_if(risk_score >= threshold AND label <> 1)::BIGINT AS fp,
             count_if(risk_score < threshold AND label = 1)::BIGINT AS fn
      FROM labelled, t GROUP BY 1, 2)
SELECT model_version, threshold, cost, tp, fp, fn FROM (
  SELECT *, (2500.0 * fn + 15.0 * fp + 8.0 * tp)::DOUBLE AS cost,
         row_number() OVER (PARTITION BY model_version ORDER BY 2500.0 * fn + 15.0 * fp + 8.0 * tp, threshold) AS rn
  FROM c) WHERE rn = 1"""


def threshold_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1, specificity and false-positive rate at thresholds 0.1 to 0.9."""
    return ev.threshold_metrics(load_labelled_scores(spark, data_dir))


THRESHOLD_METRICS_SQL = f"""WITH {LABELLED_CTE},
t AS (SELECT round(range / 10.0, 1) AS threshold FROM range(1, 10)),
c AS (SELECT threshold, count_if(risk_score >= threshold AND label = 1) AS tp,
             count_if(risk_score >= threshold AND label <> 1) AS fp,
             count_if(risk_score < threshold AND label <> 1) AS tn, count_if(risk_score < threshold AND label = 1) AS fn
      FROM labelled, t GROUP BY 1),
m AS (SELECT threshold, tp / nullif(tp + fp, 0)::DOUBLE AS p, tp / nullif(tp + fn, 0)::DOUBLE AS r, tn, fp FROM c)
SELECT threshold, p AS precision, r AS recall, 2 * p * r / nullif(p + r, 0) AS f1,
       tn / nullif(tn + fp, 0)::DOUBLE AS specificity, fp / nullif(fp + tn, 0)::DOUBLE AS fpr
FROM m"""


def precision_at_k_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall among the k highest-scored transactions, for k in 100, 1000 and 10000."""
    return ev.precision_at_k(load_labelled_scores(spark, data_dir))


PRECISION_AT_K_SQL = f"""WITH {LABELLED_CTE},
r AS (SELECT label, row_number() OVER (ORDER BY risk_score DESC, transaction_id) AS pos FROM labelled),
k AS (SELECT unnest([100, 1000, 10000]) AS k),
n AS (SELECT count(*) AS n, count_if(label = 1) AS P FROM labelled)
SELECT k::INT AS k, count_if(label = 1 AND pos <= k)::BIGINT AS hits,
       count_if(label = 1 AND pos <= k)::DOUBLE / nullif(least(k, max(n)), 0) AS precision,
       count_if(label = 1 AND pos <= k)::DOUBLE / nullif(max(P), 0) AS recall
FROM k, r, n GROUP BY k"""


def bootstrap_pr_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap interval of average precision of 'gbt-1.3' over 1,000 Poisson-weighted resamples."""
    labelled = load_labelled_scores(spark, data_dir).where(F.col("model_version") == "gbt-1.3")
    return ev.bootstrap_average_precision(labelled, 1000, seed=42)


def ab_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canary against current model from 2023-10-01: caught fraud, false alarms, lift and p-value."""
    labelled = load_labelled_scores(spark, data_dir).where(F.col("scored_at") >= F.lit("2023-10-01").cast("timestamp"))
    return ev.ab_test(labelled)


def banded_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled scores with the customer's age band at the scoring date."""
    labelled = load_labelled_scores(spark, data_dir)
    kyc = account_kyc(load_silver_kyc(spark, data_dir)).select("account_id", "date_of_birth")
    joined = labelled.join(kyc, "account_id", "left")
    return joined.withColumn("band", ev.age_band(F.col("date_of_birth"), utc_date("scored_at")))


ACCOUNT_KYC_SQL = f"""{SILVER_KYC_SQL},
acct_kyc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY kyc_date DESC NULLS LAST,
                 customer_id DESC, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
                 phone_hash DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST,
                 zip_code DESC NULLS LAST, country DESC NULLS LAST, ssn_hash DESC NULLS LAST,
                 date_of_birth DESC NULLS LAST, risk_score DESC NULLS LAST, employment_status DESC NULLS LAST,
                 annual_income DESC NULLS LAST) AS rn2 FROM silver_kyc) WHERE rn2 = 1)"""


def _band_sql(dob: str, on: str) -> str:
    age = (f"(year({on}) - year({dob}) - CASE WHEN month({on}) < month({dob}) OR (month({on}) = month({dob}) "
           f"AND day({on}) < day({dob})) THEN 1 ELSE 0 END)")
    return (f"CASE WHEN {dob} IS NULL THEN 'unknown' WHEN {age} < 30 THEN '<30' WHEN {age} < 50 THEN '30-49' "
            f"ELSE '50+' END")


BANDED_SQL = f"""{LABELLED_CTE},{ACCOUNT_KYC_SQL},
banded AS (SELECT l.*, {_band_sql("k.date_of_birth", "CAST(l.scored_at AS DATE)")} AS band
           FROM labelled l LEFT JOIN acct_kyc k ON l.account_id = k.account_id)"""


def fairness_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disparate impact and true-positive-rate gap of served decisions across age bands."""
    return ev.fairness_audit(banded_scores(spark, data_dir))


FAIRNESS_AUDIT_SQL = f"""WITH {BANDED_SQL},
per AS (SELECT band, count(*)::BIGINT AS rows, avg(CASE WHEN risk_score < 0.5 THEN 1.0 ELSE 0.0 END) AS favourable_rate,
               count_if(label = 1 AND risk_score >= 0.5)::DOUBLE / nullif(count_if(label = 1), 0) AS tpr
        FROM banded GROUP BY band),
base AS (SELECT favourable_rate AS bf, tpr AS bt FROM per WHERE band = '30-49')
SELECT band, rows, favourable_rate, tpr, favourable_rate / nullif(bf, 0) AS impact_ratio,
       favourable_rate / nullif(bf, 0) BETWEEN 0.8 AND 1.25 AS impact_pass, abs(tpr - bt) AS tpr_gap,
       abs(tpr - bt) < 0.1 AS tpr_pass
FROM per LEFT JOIN base ON true"""


def group_thresholds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per age band, the threshold at which recall first reaches 60%."""
    return ev.group_thresholds(banded_scores(spark, data_dir))


GROUP_THRESHOLDS_SQL = f"""WITH {BANDED_SQL},
per AS (SELECT band, risk_score, count_if(label = 1) AS pos, count_if(label <> 1) AS neg FROM banded GROUP BY 1, 2),
cum AS (SELECT *, sum(pos) OVER (PARTITION BY band ORDER BY risk_score DESC) AS cp,
               sum(neg) OVER (PARTITION BY band ORDER BY risk_score DESC) AS cn,
               sum(pos) OVER (PARTITION BY band) AS P FROM per),
ok AS (SELECT band, risk_score, cp / P AS recall, cp / (cp + cn) AS precision,
              row_number() OVER (PARTITION BY band ORDER BY risk_score DESC) AS rn
       FROM cum WHERE pos > 0 AND P > 0 AND cp / P >= 0.6),
b AS (SELECT band, count_if(label = 1)::BIGINT AS positives FROM banded GROUP BY band)
SELECT b.band, positives, ok.risk_score AS threshold, ok.recall, ok.precision
FROM b LEFT JOIN ok ON ok.band = b.band AND ok.rn = 1"""


def fairness_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reweighing that makes age band and fraud label independent in training data."""
    bronze = load_bronze(spark, data_dir, ["account_id"]).where(F.col("is_fraud").isNotNull())
    kyc = account_kyc(load_silver_kyc(spark, data_dir)).select("account_id", "date_of_birth")
    banded = bronze.join(kyc, "account_id", "left").withColumn(
        "band", ev.age_band(F.col("date_of_birth"), utc_date("event_time")))
    return ev.fairness_weights(banded)


FAIRNESS_WEIGHTS_SQL = f"""WITH {BRONZE_SQL},{ACCOUNT_KYC_SQL},
banded AS (SELECT b.is_fraud, {_band_sql("k.date_of_birth", "CAST(b.event_time AS DATE)")} AS band
           FROM bronze b LEFT JOIN acct_kyc k ON b.account_id = k.account_id WHERE b.is_fraud IS NOT NULL),
c AS (SELECT band, is_fraud AS label, count(*) AS rows FROM banded GROUP BY 1, 2)
SELECT band, label::INT AS label, rows::BIGINT AS rows,
       (sum(rows) OVER (PARTITION BY band))::DOUBLE * (sum(rows) OVER (PARTITION BY label))
         / ((sum(rows) OVER ())::DOUBLE * rows) AS weight
FROM c"""


def business_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly fraud loss with and without the model, review cost, net benefit and friction."""
    labelled = load_labelled_scores(spark, data_dir, with_amount=True)
    return ev.business_impact(labelled)


BUSINESS_IMPACT_SQL = f"""WITH {LABELLED_CTE},
m AS (SELECT CAST(date_trunc('month', scored_at) AS DATE) AS month,
             sum(CASE WHEN label = 1 THEN amount ELSE 0 END) AS loss_before,
             sum(CASE WHEN label = 1 AND risk_score < 0.5 THEN amount ELSE 0 END) AS loss_after,
             15.0 * count_if(risk_score >= 0.5 AND label <> 1) + 8.0 * count_if(risk_score >= 0.5 AND label = 1) AS review_cost,
             count_if(risk_score >= 0.5 AND label <> 1)::DOUBLE / nullif(count_if(label <> 1), 0) AS friction_rate
      FROM labelled GROUP BY 1)
SELECT month, loss_before, loss_after, review_cost, loss_before - loss_after - review_cost AS net_benefit,
       (loss_before - loss_after - review_cost) / nullif(review_cost, 0) AS roi, friction_rate
FROM m"""


def focal_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row weights emphasising what the served model got wrong, for a second fit."""
    return ev.focal_weights(load_labelled_scores(spark, data_dir))


FOCAL_WEIGHTS_SQL = f"""WITH {LABELLED_CTE}
SELECT transaction_id, label::INT AS label,
       pow(1 - CASE WHEN label = 1 THEN risk_score ELSE 1 - risk_score END, 2) AS weight
FROM labelled"""


SEGMENT_ATTRIBUTES = ["channel", "transaction_type", "merchant_category", "geo_location"]


def missed_fraud_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where fraud slipped past the model, by channel, transaction type, merchant category, location and all their combinations."""
    attributes = load_bronze(spark, data_dir).select(
        "transaction_id", *[F.lower(F.trim(c)).alias(c) for c in SEGMENT_ATTRIBUTES])
    labelled = load_labelled_scores(spark, data_dir, with_amount=True).join(attributes, "transaction_id")
    return ev.missed_fraud_segments(labelled, SEGMENT_ATTRIBUTES)


def _segment_sql(subset: list[str]) -> str:
    values = ", ".join(c if c in subset else f"NULL AS {c}" for c in SEGMENT_ATTRIBUTES)
    return f"""SELECT '{",".join(subset)}' AS attributes, {values}, count(*)::BIGINT AS rows, count_if(label = 1)::BIGINT AS frauds,
  count_if(missed)::BIGINT AS missed, coalesce(sum(amount) FILTER (WHERE missed), 0.0) AS missed_amount,
  count_if(missed) / count_if(label = 1) AS miss_rate FROM parts GROUP BY {", ".join(subset)} HAVING count_if(missed) > 0"""


MISSED_FRAUD_SEGMENTS_SQL = f"""WITH {LABELLED_CTE},
parts AS (SELECT l.label, l.amount, l.label = 1 AND l.risk_score < 0.5 AS missed,
                 {", ".join(f"lower(trim(b.{c})) AS {c}" for c in SEGMENT_ATTRIBUTES)}
          FROM labelled l JOIN bronze b USING (transaction_id))
""" + "\nUNION ALL ".join(_segment_sql([c for k, c in enumerate(SEGMENT_ATTRIBUTES) if subset >> k & 1]) for subset in range(1, 16))
