"""Inputs shared by the jobs: bronze transactions, silver KYC and labelled served scores.

Each job rebuilds these lazily from the raw tables of a data folder, so a job's work
grows with the tables it reads. Stored layers can be passed to the operators
directly instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.cleaning import bronze_transactions, current_kyc
from riskloom.operators.evaluation import labelled_scores
from riskloom.sources.readers import read_kyc, read_table, read_transactions
from riskloom.sources.schemas import KYC_COLUMNS, TRANSACTION_COLUMNS


def load_bronze(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Bronze transactions; with ``columns``, only those and the ones that every bronze row needs are read."""
    return bronze_transactions(read_transactions(spark, data_dir), columns)


def load_silver_kyc(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_kyc(read_kyc(spark, data_dir))


def load_labelled_scores(spark: SparkSession, data_dir: str, with_amount: bool = False) -> DataFrame:
    return labelled_scores(read_table(spark, data_dir, "score_log"), load_bronze(spark, data_dir, []), with_amount)


def _order_rest(cols: list[str], first: list[str]) -> str:
    rest = [c for c in cols if c not in first]
    return ", ".join(f"{c} DESC NULLS LAST" for c in first + rest)


# DuckDB reference SQL for bronze transactions: latest event_time per transaction_id,
# ties to larger label, larger amount, then the other columns; event_date filled from event_time.
BRONZE_SQL = f"""
bronze AS (
  SELECT {", ".join(c if c != "event_date" else "coalesce(event_date, CAST(event_time AS DATE)) AS event_date"
                    for c in TRANSACTION_COLUMNS)}
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY
          {_order_rest([c for c in TRANSACTION_COLUMNS if c != "transaction_id"], ["event_time", "is_fraud", "amount"])}) AS rn
        FROM card_transactions) t
  WHERE rn = 1)"""

# DuckDB reference SQL for silver KYC: phones cleaned, latest kyc_date per (customer, account).
SILVER_KYC_SQL = f"""
kyc_clean AS (
  SELECT * REPLACE (CASE WHEN length(regexp_replace(phone_hash, '[^0-9]', '', 'g')) = 10
                         THEN regexp_replace(phone_hash, '[^0-9]', '', 'g')
                         WHEN length(regexp_replace(phone_hash, '[^0-9]', '', 'g')) = 11
                         THEN substr(regexp_replace(phone_hash, '[^0-9]', '', 'g'), 2, 10) END AS phone_hash)
  FROM kyc_records),
silver_kyc AS (
  SELECT {", ".join(KYC_COLUMNS)}
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, account_id ORDER BY
          {_order_rest([c for c in KYC_COLUMNS if c not in ("customer_id", "account_id")], ["kyc_date"])}) AS rn
        FROM kyc_clean) t
  WHERE rn = 1)"""

# DuckDB reference SQL for labelled served scores: first non-error scoring per
# transaction joined to its bronze label; null labels dropped.
LABELLED_SQL = """
first_scores AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY scored_at, score_id) AS rn
                 FROM score_log WHERE is_error = 0 AND risk_score IS NOT NULL) s WHERE rn = 1),
labelled AS (
  SELECT s.score_id, s.transaction_id, s.account_id, s.scored_at, s.model_version, s.risk_score,
         s.anomaly_score, s.latency_ms, b.is_fraud AS label, coalesce(b.amount, 0.0) AS amount
  FROM first_scores s JOIN bronze b ON s.transaction_id = b.transaction_id
  WHERE b.is_fraud IS NOT NULL)"""
