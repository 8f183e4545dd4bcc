"""Ingestion, storage, quality and sampling jobs.

Jobs that write take their output folder from ``riskloom.session.work_dir`` (under the
shared checkpoint folder unless ``riskloom.work.dir`` is set); every run writes to a new
folder and returns what it wrote, read back.
"""

from __future__ import annotations

import json
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import cleaning as cl
from riskloom.operators import quality as qa
from riskloom.plans.common import BRONZE_SQL, SILVER_KYC_SQL, load_bronze
from riskloom.session import work_dir
from riskloom.sources import writers as wr
from riskloom.sources.readers import read_kyc, read_table, read_transactions
from riskloom.sources.schemas import KYC_COLUMNS, TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from riskloom.streaming import messages as ms

REQUIRED_TRANSACTION_COLUMNS = ["transaction_id", "account_id", "amount", "event_time", "event_date"]


def _write_counts(spark: SparkSession, path: str, counts: dict) -> None:
    spark.createDataFrame([(json.dumps(counts, sort_keys=True),)], "value string").coalesce(1).write.mode(
        "overwrite").text(path)


def ingest_transactions(raw: DataFrame, out_dir: str) -> DataFrame:
    """Profile raw transactions, keep the latest row per id, date them and write the bronze
    layer partitioned by event_date; returns bronze read back.

    Writes ``quality`` (profile of the input before deduplication), ``bronze`` and
    ``counts`` (input, output and removed rows) under ``out_dir``. A rerun over the same
    folder replaces the same date partitions without duplicating rows.
    """
    spark = raw.sparkSession
    wr.write_report(qa.quality_report(raw), f"{out_dir}/quality")
    bronze = cl.bronze_transactions(raw)
    path = f"{out_dir}/bronze"
    wr.write_partitioned(bronze, path, ["event_date"], sort_within=["account_id", "event_time"])
    stored = spark.read.parquet(path).select(*TRANSACTION_COLUMNS)
    n_in, n_out = raw.count(), stored.count()
    _write_counts(spark, f"{out_dir}/counts", {"input": n_in, "output": n_out, "removed": n_in - n_out})
    return stored


def ingest_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land raw card transactions in the bronze layer: typed, profiled, deduplicated, dated,
    written by event date."""
    return ingest_transactions(read_transactions(spark, data_dir), work_dir(spark, "ingest-transactions"))


INGEST_TRANSACTIONS_SQL = f"WITH {BRONZE_SQL} SELECT * FROM bronze"


def ingest_kyc(raw: DataFrame, out_dir: str) -> DataFrame:
    """Clean phones, profile, keep the current row per (customer, account) and write the silver
    layer partitioned by country (null country in its own partition); returns it read back."""
    spark = raw.sparkSession
    cleaned = cl.clean_kyc_phones(raw)
    wr.write_report(qa.quality_report(cleaned), f"{out_dir}/quality")
    silver = cl.keep_latest(cleaned, ["customer_id", "account_id"], ["kyc_date"]).select(*KYC_COLUMNS)
    path = f"{out_dir}/silver"
    wr.write_partitioned(silver, path, ["country"], sort_within=["account_id"])
    stored = spark.read.parquet(path).select(*KYC_COLUMNS)
    _write_counts(spark, f"{out_dir}/counts", {"input": raw.count(), "output": stored.count()})
    return stored


def ingest_kyc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land raw KYC records in the silver layer: phones cleaned, one current record per key,
    written by country."""
    return ingest_kyc(read_kyc(spark, data_dir), work_dir(spark, "ingest-kyc"))


INGEST_KYC_SQL = f"WITH {SILVER_KYC_SQL} SELECT * FROM silver_kyc"


def replace_date_partitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite only the event dates present in a new batch; a rerun changes nothing."""
    raw = read_transactions(spark, data_dir)
    cut = F.lit("2023-07-01 00:00:00").cast("timestamp")
    existing = cl.bronze_transactions(raw.where(F.col("event_time") < cut))
    batch = cl.bronze_transactions(raw.where(F.col("event_time") >= F.lit("2023-06-25 00:00:00").cast("timestamp")))
    path = work_dir(spark, "replace-partitions") + "/bronze"
    wr.write_partitioned(existing, path, ["event_date"])
    wr.replace_partitions(batch, path, "event_date", "transaction_id")
    table = wr.replace_partitions(batch, path, "event_date", "transaction_id")
    return table.select("transaction_id", "account_id", "amount", "event_time", "event_date", "is_fraud")


def _bronze_of(where: str) -> str:
    return BRONZE_SQL.replace("FROM card_transactions", f"FROM card_transactions WHERE {where}")


REPLACE_DATE_PARTITIONS_SQL = f"""WITH {_bronze_of("event_time < TIMESTAMPTZ '2023-07-01 00:00:00+00'")},
old AS (SELECT * FROM bronze),
{_bronze_of("event_time >= TIMESTAMPTZ '2023-06-25 00:00:00+00'").replace("bronze AS (", "batch AS (", 1)}
SELECT transaction_id, account_id, amount, event_time, event_date, is_fraud FROM batch
UNION ALL
SELECT transaction_id, account_id, amount, event_time, event_date, is_fraud FROM old
WHERE event_date NOT IN (SELECT event_date FROM batch) AND transaction_id NOT IN (SELECT transaction_id FROM batch)"""


def evolve_bronze_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append transactions that arrive with a promotion code, which the stored bronze table does not know yet.

    The table gains the column; rows stored before read it as null, and a transaction that arrives again replaces its older row.
    """
    path = work_dir(spark, "evolve-bronze") + "/bronze"
    before = F.col("event_time") < F.lit("2023-11-01 00:00:00").cast("timestamp")
    wr.append_version(cl.bronze_transactions(read_transactions(spark, data_dir).where(before)), path, "transaction_id", ["event_date"])
    decoded = ms.decode_messages(read_table(spark, data_dir, "txn_messages"), ("promo_code",))
    columns = [*TRANSACTION_COLUMNS, "promo_code"]
    wr.append_version(ms.first_copies(ms.good_transactions(decoded)).select(*columns), path, "transaction_id", ["event_date"])
    return wr.read_versions(spark, path, "transaction_id").select(*columns)


_FIELD_SQL = {"amount": "TRY_CAST(j ->> 'amount' AS DOUBLE)", "is_fraud": "TRY_CAST(j ->> 'is_fraud' AS INT)", "event_time": "event_time",
              "event_date": "coalesce(TRY_CAST(j ->> 'event_date' AS DATE), CAST(event_time AS DATE))"}

EVOLVE_BRONZE_SCHEMA_SQL = f"""WITH {_bronze_of("event_time < TIMESTAMPTZ '2023-11-01 00:00:00+00'")},
m AS (SELECT *, msg_value::JSON AS j FROM txn_messages WHERE json_valid(msg_value) AND json_type(msg_value::JSON) = 'OBJECT'),
t AS (SELECT *, TRY_CAST(rtrim(j ->> 'event_time', 'Z') || 'Z' AS TIMESTAMPTZ) AS event_time FROM m),
good AS (SELECT *, row_number() OVER (PARTITION BY j ->> 'transaction_id' ORDER BY published_at, msg_partition, msg_offset) AS rn FROM t
         WHERE j ->> 'transaction_id' IS NOT NULL AND j ->> 'account_id' IS NOT NULL AND event_time IS NOT NULL
               AND TRY_CAST(j ->> 'amount' AS DOUBLE) IS NOT NULL),
arrived AS (SELECT {", ".join(f"{_FIELD_SQL.get(c, f"j ->> '{c}'")} AS {c}" for c in [*TRANSACTION_COLUMNS, "promo_code"])}
            FROM good WHERE rn = 1)
SELECT * FROM arrived
UNION ALL SELECT *, NULL FROM bronze WHERE transaction_id NOT IN (SELECT transaction_id FROM arrived)"""


def upsert_kyc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newer KYC versions into the current identity table and store it by country."""
    raw = read_kyc(spark, data_dir)
    start = F.lit("2023-01-01").cast("date")
    target = cl.current_kyc(raw.where((F.col("kyc_date") < start) | F.col("kyc_date").isNull()))
    source = cl.current_kyc(raw.where(F.col("kyc_date") >= start))
    merged = wr.upsert(target, source, ["customer_id", "account_id"])
    path = work_dir(spark, "upsert-kyc") + "/silver"
    wr.write_partitioned(merged, path, ["country"])
    return spark.read.parquet(path).select("customer_id", "account_id", "phone_hash", "address", "country",
                                           "kyc_date", "risk_score")


UPSERT_KYC_SQL = (f"""WITH {SILVER_KYC_SQL.replace("FROM kyc_records)", "FROM kyc_records WHERE kyc_date < DATE '2023-01-01' OR kyc_date IS NULL)")},
tgt AS (SELECT * FROM silver_kyc),
{SILVER_KYC_SQL.replace("FROM kyc_records)", "FROM kyc_records WHERE kyc_date >= DATE '2023-01-01')").replace("kyc_clean", "kyc_new").replace("silver_kyc AS", "src AS")}
SELECT customer_id, account_id, phone_hash, address, country, kyc_date, risk_score FROM src
UNION ALL
SELECT customer_id, account_id, phone_hash, address, country, kyc_date, risk_score FROM tgt t
WHERE NOT EXISTS (SELECT 1 FROM src s WHERE s.customer_id = t.customer_id AND s.account_id = t.account_id)""")


def bucket_transactions_by_account_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store bronze transactions as a catalog table with 256 buckets on account_id."""
    path = work_dir(spark, "bucketed")
    name = f"bronze_by_account_{uuid.uuid4().hex[:8]}"
    table = wr.write_bucketed(load_bronze(spark, data_dir), name, path, "account_id", 256)
    return table.select("transaction_id", "account_id", "amount", "event_time", "is_fraud")


BUCKET_TRANSACTIONS_BY_ACCOUNT_SQL = f"""WITH {BRONZE_SQL}
SELECT transaction_id, account_id, amount, event_time, is_fraud FROM bronze"""


def apply_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep 12 months before 2024-01-01; expired date partitions are deleted from storage, newer ones stay."""
    path = work_dir(spark, "retention") + "/bronze"
    wr.write_partitioned(load_bronze(spark, data_dir), path, ["event_date"])
    stored = spark.read.parquet(path)
    as_of, months = "2024-01-01", 12
    # Distinct dates of the table: one value per day, so this list is small.
    expired = F.col("event_date") < F.add_months(F.lit(as_of).cast("date"), -months)
    dropped = [r[0] for r in stored.where(expired).select("event_date").distinct().collect()]
    wr.delete_partitions(spark, path, "event_date", dropped)
    return cl.apply_retention(spark.read.parquet(path), as_of, months).select("transaction_id", "event_date", "amount")


APPLY_RETENTION_SQL = f"""WITH {BRONZE_SQL}
SELECT transaction_id, event_date, amount FROM bronze
WHERE event_date >= DATE '2023-01-01' AND event_date < DATE '2024-01-01'"""


def validate_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check raw transactions against the contract; valid rows go to a clean table and the
    others to a quarantine with their reasons."""
    checked = cl.validate_transactions(read_transactions(spark, data_dir))
    out = work_dir(spark, "validate")
    checked.where("valid").drop("valid", "reasons").write.mode("overwrite").parquet(f"{out}/clean")
    checked.where("NOT valid").drop("valid").write.mode("overwrite").parquet(f"{out}/quarantine")
    return checked.select("transaction_id", "event_time", "amount", "valid", "reasons")


VALIDATE_TRANSACTIONS_SQL = """WITH r AS (SELECT transaction_id, event_time, amount, list_sort(list_filter([
    CASE WHEN currency IS NULL OR NOT regexp_full_match(upper(trim(currency)), '[A-Z]{3}') THEN 'bad_currency' END,
    CASE WHEN is_fraud IS NOT NULL AND is_fraud NOT IN (0, 1) THEN 'bad_label' END,
    CASE WHEN event_date IS NOT NULL AND event_date <> CAST(event_time AS DATE) THEN 'date_mismatch' END,
    CASE WHEN amount < 0 THEN 'negative_amount' END,
    CASE WHEN amount IS NULL THEN 'null_amount' END,
    CASE WHEN event_date IS NULL THEN 'null_event_date' END,
    CASE WHEN is_fraud IS NULL THEN 'null_label' END], lambda x: x IS NOT NULL)) AS reasons FROM card_transactions)
SELECT transaction_id, event_time, amount, len(reasons) = 0 AS valid, reasons FROM r"""


def tokenize_pii_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace personal KYC columns with keyed tokens.

    The key comes from the setting ``riskloom.pii.key``. Without one, a random key is drawn for the
    session, so tokens match within the session only.
    """
    key = spark.conf.get("riskloom.pii.key", None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set("riskloom.pii.key", key)
    out = cl.tokenize_pii(read_kyc(spark, data_dir), key)
    return out.select("customer_id", "account_id", "kyc_date", *cl.PII_COLUMNS)


def transaction_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, nulls per column, duplicates on id columns and negative amounts of raw transactions."""
    return qa.quality_report(read_transactions(spark, data_dir))


def _quality_sql() -> str:
    cols = TRANSACTION_COLUMNS
    keys = [c for c in cols if "id" in c or "key" in c]
    parts = ["SELECT 'total_records' AS metric, NULL::VARCHAR AS column_name, count(*)::BIGINT AS value, "
             "NULL::DOUBLE AS percentage FROM card_transactions"]
    for c in cols:
        parts.append(f"SELECT 'null_count', '{c}', count_if({c} IS NULL)::BIGINT, "
                     f"coalesce(round(100.0 * count_if({c} IS NULL) / nullif(count(*), 0), 2), 0.0) FROM card_transactions")
    parts.append(f"SELECT 'duplicates', NULL, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(keys)} "
                 f"FROM card_transactions)))::BIGINT, coalesce(round(100.0 * (count(*) - (SELECT count(*) FROM "
                 f"(SELECT DISTINCT {', '.join(keys)} FROM card_transactions))) / nullif(count(*), 0), 2), 0.0) "
                 f"FROM card_transactions")
    parts.append("SELECT 'negative_amounts', 'amount', count_if(amount < 0)::BIGINT, NULL FROM card_transactions")
    return "\nUNION ALL ".join(parts)


TRANSACTION_QUALITY_REPORT_SQL = _quality_sql()


def missingness_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column null rates of the KYC table with a severity grade."""
    return qa.missingness(read_kyc(spark, data_dir))


MISSINGNESS_REPORT_SQL = "\nUNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count_if({c} IS NULL)::BIGINT AS null_count,
       coalesce(round(100.0 * count_if({c} IS NULL) / nullif(count(*), 0), 2), 0.0) AS null_pct,
       CASE WHEN count_if({c} IS NULL) / nullif(count(*), 0) > 0.5 THEN 'high'
            WHEN count_if({c} IS NULL) / nullif(count(*), 0) > 0.2 THEN 'medium' ELSE 'low' END AS severity
FROM kyc_records""" for c in KYC_COLUMNS)


def batch_contract_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily completeness, freshness, volume-drop and schema checks of arriving transactions."""
    arrived = read_table(spark, data_dir, "card_transactions")
    return qa.contract_checks(read_transactions(spark, data_dir), TRANSACTION_SCHEMA, REQUIRED_TRANSACTION_COLUMNS,
                              arrived=arrived)


BATCH_CONTRACT_CHECKS_SQL = """WITH d AS (SELECT CAST(event_time AS DATE) AS batch_date, count(*)::BIGINT AS rows,
    count_if(transaction_id IS NULL OR account_id IS NULL OR amount IS NULL OR event_time IS NULL
             OR event_date IS NULL)::BIGINT AS missing_required, max(event_time) AS max_event_time
  FROM card_transactions GROUP BY 1)
SELECT batch_date, rows, missing_required, 1 - missing_required / rows AS completeness, max_event_time,
       rows / (lag(rows) OVER (ORDER BY batch_date))::DOUBLE - 1 AS volume_change,
       coalesce(rows / (lag(rows) OVER (ORDER BY batch_date))::DOUBLE - 1 < -0.5, false) AS volume_drop,
       true AS schema_ok
FROM d"""


def sample_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounded-size sample of bronze transactions (about 100,000 rows) for exploration."""
    return cl.sample_to_size(load_bronze(spark, data_dir, ["account_id"]), "transaction_id", 100_000, 42).select(
        "transaction_id", "account_id", "amount", "is_fraud")


def stratified_fraud_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fraud row and a tenth of legitimate rows, by a seeded key hash."""
    return cl.stratified_fraud_sample(load_bronze(spark, data_dir, [])).select("transaction_id", "is_fraud", "amount")


def holdout_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of accounts held out whole from training."""
    return cl.holdout_flag(load_bronze(spark, data_dir, ["account_id"])).select("transaction_id", "account_id", "holdout")


def downsample_negatives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All positives and about ten negatives per positive."""
    return cl.downsample_negatives(load_bronze(spark, data_dir, [])).select("transaction_id", "is_fraud")
