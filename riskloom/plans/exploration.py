"""Exploration jobs over bronze transactions, each with DuckDB reference SQL over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import cleaning, explore
from riskloom.plans.common import BRONZE_SQL, load_bronze


def daily_fraud_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much fraud was there each day: volume, fraud count, rate and amounts per event date."""
    return explore.daily_fraud(load_bronze(spark, data_dir, []))


DAILY_FRAUD_SQL = f"""WITH {BRONZE_SQL}
SELECT event_date, count(*)::BIGINT AS total_volume, count_if(is_fraud = 1)::BIGINT AS fraud_count,
       avg(is_fraud::DOUBLE) AS fraud_rate, sum(amount) AS total_amount,
       coalesce(sum(CASE WHEN is_fraud = 1 THEN amount END), 0.0) AS fraud_amount
FROM bronze GROUP BY event_date"""


def label_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall fraud balance of bronze transactions with the imbalance ratio and a severity grade."""
    return explore.label_distribution(load_bronze(spark, data_dir, []))


LABEL_DISTRIBUTION_SQL = f"""WITH {BRONZE_SQL},
a AS (SELECT count(*)::BIGINT AS total, count_if(is_fraud = 1)::BIGINT AS fraud,
             count_if(is_fraud IS NULL)::BIGINT AS unlabelled FROM bronze)
SELECT total, fraud, total - fraud AS legitimate, unlabelled,
       round(100.0 * fraud / total, 4) AS fraud_pct,
       CASE WHEN fraud > 0 THEN round((total - fraud)::DOUBLE / fraud, 2) END AS imbalance_ratio,
       CASE WHEN round(100.0 * fraud / total, 4) < 0.1 THEN 'extreme'
            WHEN round(100.0 * fraud / total, 4) < 1 THEN 'high' ELSE 'moderate' END AS severity
FROM a"""


def weekday_fraud_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate and volume by UTC day of week (1 = Sunday)."""
    return explore.weekday_fraud(load_bronze(spark, data_dir, []))


WEEKDAY_FRAUD_SQL = f"""WITH {BRONZE_SQL}
SELECT (dayofweek(event_time) + 1)::INT AS weekday, count(*)::BIGINT AS volume,
       avg(is_fraud::DOUBLE) AS avg_fraud_rate
FROM bronze GROUP BY 1"""


def hourly_fraud_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate and volume by UTC hour of day."""
    return explore.hourly_fraud(load_bronze(spark, data_dir, []))


HOURLY_FRAUD_SQL = f"""WITH {BRONZE_SQL}
SELECT hour(event_time)::INT AS hour, count(*)::BIGINT AS volume, avg(is_fraud::DOUBLE) AS avg_fraud_rate
FROM bronze GROUP BY 1"""


def amount_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of amounts: min, max, mean, median, p95, p99 and sample deviation."""
    return explore.amount_summary(load_bronze(spark, data_dir, []))


def amount_by_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount statistics of fraudulent against legitimate transactions."""
    return explore.amount_by_label(load_bronze(spark, data_dir, []))


def amount_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and fraud rate in amount bands cut at 100, 500, 1000 and 5000."""
    return explore.amount_bands(load_bronze(spark, data_dir, []))


AMOUNT_BANDS_SQL = f"""WITH {BRONZE_SQL},
b AS (SELECT *, CASE WHEN amount IS NULL THEN 'unknown' WHEN amount < 100 THEN '0-100'
                     WHEN amount < 500 THEN '100-500' WHEN amount < 1000 THEN '500-1000'
                     WHEN amount < 5000 THEN '1000-5000' ELSE '5000+' END AS band,
                CASE WHEN amount IS NULL THEN 6 WHEN amount < 100 THEN 1 WHEN amount < 500 THEN 2
                     WHEN amount < 1000 THEN 3 WHEN amount < 5000 THEN 4 ELSE 5 END AS band_order
      FROM bronze)
SELECT band, band_order::INT AS band_order, count(*)::BIGINT AS count, avg(is_fraud::DOUBLE) AS fraud_rate
FROM b GROUP BY band, band_order"""


def shared_devices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices used by more than one account, with their transaction count and fraud rate."""
    return explore.shared_devices(load_bronze(spark, data_dir, ["account_id", "device_id"]))


DEVICE_USAGE_SQL = f"""{BRONZE_SQL},
usage AS (SELECT device_id, count(DISTINCT account_id)::BIGINT AS account_count,
                 count(*)::BIGINT AS transaction_count, avg(is_fraud::DOUBLE) AS fraud_rate
          FROM bronze WHERE device_id IS NOT NULL GROUP BY device_id)"""

SHARED_DEVICES_SQL = f"""WITH {DEVICE_USAGE_SQL}
SELECT device_id, account_count, transaction_count, fraud_rate FROM usage WHERE account_count > 1"""


def device_reuse_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How widespread device sharing is."""
    return explore.device_reuse_summary(load_bronze(spark, data_dir, ["account_id", "device_id"]))


DEVICE_REUSE_SUMMARY_SQL = f"""WITH {DEVICE_USAGE_SQL}
SELECT count(*)::BIGINT AS total_devices, count_if(account_count > 1)::BIGINT AS shared_devices,
       count_if(account_count >= 10)::BIGINT AS devices_10plus,
       coalesce(round(100.0 * count_if(account_count > 1) / nullif(count(*), 0), 2), 0.0) AS shared_pct
FROM usage"""


def top_shared_devices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten devices used by the most accounts."""
    return explore.top_shared_devices(load_bronze(spark, data_dir, ["account_id", "device_id"]))


TOP_SHARED_DEVICES_SQL = f"""WITH {DEVICE_USAGE_SQL}
SELECT * FROM (SELECT row_number() OVER (ORDER BY account_count DESC, device_id)::INT AS rank,
                      device_id, account_count, transaction_count FROM usage) WHERE rank <= 10"""


def merchant_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency encoding of merchants: rows per merchant and share of all rows."""
    return explore.merchant_frequency(load_bronze(spark, data_dir, ["merchant_id"]))


MERCHANT_FREQUENCY_SQL = f"""WITH {BRONZE_SQL}
SELECT merchant_id, count(*)::BIGINT AS count, count(*)::DOUBLE / (SELECT count(*) FROM bronze) AS share
FROM bronze WHERE merchant_id IS NOT NULL GROUP BY merchant_id"""


def subnet_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts, transactions and fraud rate per /24 IPv4 subnet."""
    return explore.subnet_clusters(load_bronze(spark, data_dir, ["account_id", "ip_address"]))


SUBNET_CLUSTERS_SQL = f"""WITH {BRONZE_SQL},
ips AS (SELECT *, trim(ip_address) AS ip FROM bronze)
SELECT regexp_extract(ip, '^([0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}})\\.', 1) AS subnet,
       count(DISTINCT account_id)::BIGINT AS accounts, count(*)::BIGINT AS txns, avg(is_fraud::DOUBLE) AS fraud_rate
FROM ips WHERE regexp_full_match(ip, '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}')
GROUP BY 1"""


def time_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validation and test periods of bronze transactions by event date."""
    return cleaning.time_split(load_bronze(spark, data_dir, [])).select("transaction_id", "event_date", "split")


TIME_SPLIT_SQL = f"""WITH {BRONZE_SQL}
SELECT transaction_id, event_date,
       CASE WHEN event_date <= DATE '2023-09-30' THEN 'train' WHEN event_date >= DATE '2023-12-01' THEN 'test'
            ELSE 'validation' END AS split
FROM bronze"""


def rolling_month_folds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward folds: three training months then one validation month, stepping monthly."""
    return cleaning.rolling_month_folds(load_bronze(spark, data_dir, []))


ROLLING_MONTH_FOLDS_SQL = f"""WITH {BRONZE_SQL},
m AS (SELECT transaction_id, month(event_date) AS mo FROM bronze WHERE year(event_date) = 2023),
f AS (SELECT range::INT AS fold FROM range(1, 10))
SELECT f.fold, m.transaction_id, CASE WHEN m.mo = f.fold + 3 THEN 'validate' ELSE 'train' END AS role
FROM m JOIN f ON m.mo BETWEEN f.fold AND f.fold + 3"""

