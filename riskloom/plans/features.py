"""Feature and identity jobs, with brute-force DuckDB reference SQL (self-joins over the raw
tables) where the result is exact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import features as fe
from riskloom.operators import identity as idn
from riskloom.plans.common import BRONZE_SQL, SILVER_KYC_SQL, load_bronze, load_silver_kyc
from riskloom.plans.evaluation import ACCOUNT_KYC_SQL
from riskloom.session import work_dir
from riskloom.sources.readers import read_kyc, read_table


def rolling_amounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account count, sum, mean and deviation of earlier amounts over 7, 30 and 90 days."""
    return fe.rolling_amounts(load_bronze(spark, data_dir, ["account_id"]))


def _rolling_cols(d: int) -> str:
    cond = f"h.event_time >= b.event_time - INTERVAL {d} DAY AND h.event_time < b.event_time"
    return (f"count(h.transaction_id) FILTER (WHERE {cond})::BIGINT AS count_{d}d, "
            f"coalesce(sum(h.amount) FILTER (WHERE {cond}), 0.0) AS sum_{d}d, "
            f"avg(h.amount) FILTER (WHERE {cond}) AS mean_{d}d, stddev_samp(h.amount) FILTER (WHERE {cond}) AS std_{d}d")


ROLLING_AMOUNTS_SQL = f"""WITH {BRONZE_SQL}
SELECT b.transaction_id, {_rolling_cols(7)}, {_rolling_cols(30)}, {_rolling_cols(90)}
FROM bronze b LEFT JOIN bronze h ON h.account_id = b.account_id AND h.event_time < b.event_time
     AND h.event_time >= b.event_time - INTERVAL 90 DAY
GROUP BY b.transaction_id"""


def velocity_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time since the last transaction, 1-hour and 24-hour counts and an amount spike flag."""
    return fe.velocity_features(load_bronze(spark, data_dir, ["account_id"]))


VELOCITY_FEATURES_SQL = f"""WITH {BRONZE_SQL},
v AS (SELECT b.transaction_id, any_value(b.amount) AS amount,
             (epoch_us(any_value(b.event_time)) - epoch_us(max(h.event_time))) / 1e6 AS secs_since_last,
             count(h.transaction_id) FILTER (WHERE h.event_time >= b.event_time - INTERVAL 1 HOUR)::BIGINT AS count_1h,
             count(h.transaction_id) FILTER (WHERE h.event_time >= b.event_time - INTERVAL 24 HOUR)::BIGINT AS count_24h,
             avg(h.amount) FILTER (WHERE h.event_time >= b.event_time - INTERVAL 30 DAY) AS m30
      FROM bronze b LEFT JOIN bronze h ON h.account_id = b.account_id AND h.event_time < b.event_time
      GROUP BY b.transaction_id)
SELECT transaction_id, secs_since_last, count_1h, count_24h,
       CASE WHEN m30 <> 0 AND amount IS NOT NULL THEN amount / m30 END AS amount_ratio,
       coalesce(CASE WHEN m30 <> 0 AND amount IS NOT NULL THEN amount / m30 END > 5, false) AS spike
FROM v"""


def device_reuse_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Other accounts on the same device in the 7 days before each transaction."""
    return fe.device_reuse_feature(load_bronze(spark, data_dir, ["account_id", "device_id"]))


DEVICE_REUSE_FEATURE_SQL = f"""WITH {BRONZE_SQL}
SELECT b.transaction_id, count(DISTINCT h.account_id)::BIGINT AS other_accounts_7d
FROM bronze b LEFT JOIN bronze h ON h.device_id = b.device_id AND h.account_id <> b.account_id
     AND h.event_time >= b.event_time - INTERVAL 7 DAY AND h.event_time < b.event_time
GROUP BY b.transaction_id"""


def merchant_target_encoding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate of each merchant's earlier labelled transactions, as a leak-free feature."""
    return fe.merchant_target_encoding(load_bronze(spark, data_dir, ["merchant_id"]))


MERCHANT_TARGET_ENCODING_SQL = f"""WITH {BRONZE_SQL}
SELECT b.transaction_id, b.merchant_id, count(h.is_fraud)::BIGINT AS prior_n, avg(h.is_fraud::DOUBLE) AS merchant_fraud_rate
FROM bronze b LEFT JOIN bronze h ON h.merchant_id = b.merchant_id AND h.event_time < b.event_time AND h.is_fraud IS NOT NULL
WHERE b.merchant_id IS NOT NULL GROUP BY b.transaction_id, b.merchant_id"""


def login_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login frequency, recent failures and new-device flag per login."""
    return fe.login_features(read_table(spark, data_dir, "login_events"))


LOGIN_FEATURES_SQL = """WITH l AS (SELECT DISTINCT ON (login_id) * FROM login_events ORDER BY login_id)
SELECT a.login_id, a.account_id,
       count(h.login_id) FILTER (WHERE h.event_time >= a.event_time - INTERVAL 24 HOUR)::BIGINT AS logins_24h,
       coalesce(sum(h.failed) FILTER (WHERE h.event_time >= a.event_time - INTERVAL 1 HOUR), 0)::BIGINT AS failures_1h,
       CASE WHEN a.device_id IS NOT NULL THEN count(h.login_id) FILTER (WHERE h.device_id = a.device_id) = 0 END AS new_device
FROM l a LEFT JOIN l h ON h.account_id = a.account_id AND h.event_time < a.event_time
GROUP BY a.login_id, a.account_id, a.device_id"""


def activity_entropy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shannon entropy of each account's transaction hours and locations."""
    return fe.activity_entropy(load_bronze(spark, data_dir, ["account_id", "geo_location"]))


ACTIVITY_ENTROPY_SQL = f"""WITH {BRONZE_SQL},
h AS (SELECT account_id, hour(event_time) AS v, count(*) AS c FROM bronze GROUP BY 1, 2),
g AS (SELECT account_id, upper(trim(geo_location)) AS v, count(*) AS c FROM bronze WHERE geo_location IS NOT NULL GROUP BY 1, 2),
he AS (SELECT account_id, -sum(c / t * log2(c / t)) AS e FROM (SELECT *, sum(c) OVER (PARTITION BY account_id) AS t FROM h) GROUP BY 1),
ge AS (SELECT account_id, -sum(c / t * log2(c / t)) AS e FROM (SELECT *, sum(c) OVER (PARTITION BY account_id) AS t FROM g) GROUP BY 1),
n AS (SELECT account_id, count(*)::BIGINT AS n FROM bronze GROUP BY 1)
SELECT n.account_id, n, coalesce(he.e, 0.0) AS hour_entropy, ge.e AS geo_entropy
FROM n LEFT JOIN he USING (account_id) LEFT JOIN ge USING (account_id)"""


def location_anomaly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and quickly changed transaction locations per account."""
    return fe.location_anomaly(load_bronze(spark, data_dir, ["account_id", "geo_location"]))


LOCATION_ANOMALY_SQL = f"""WITH {BRONZE_SQL},
b AS (SELECT transaction_id, account_id, event_time, upper(trim(geo_location)) AS loc FROM bronze),
p AS (SELECT a.transaction_id, any_value(a.loc) AS loc, any_value(a.event_time) AS t,
             count(h.transaction_id) FILTER (WHERE h.loc = a.loc) AS same,
             max(h.event_time) FILTER (WHERE h.loc IS NOT NULL) AS prev_t,
             arg_max(h.loc, h.event_time) FILTER (WHERE h.loc IS NOT NULL) AS prev_loc
      FROM b a LEFT JOIN b h ON h.account_id = a.account_id AND h.event_time < a.event_time
      GROUP BY a.transaction_id)
SELECT transaction_id, CASE WHEN loc IS NOT NULL THEN same = 0 END AS new_location,
       CASE WHEN loc IS NOT NULL THEN coalesce(t - prev_t <= INTERVAL 1 HOUR AND prev_loc <> loc, false) END AS fast_change
FROM p"""


def account_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's last 50 transactions, padded at the front, with a mask."""
    return fe.account_sequences(load_bronze(spark, data_dir))


ACCOUNT_SEQUENCES_SQL = f"""WITH {BRONZE_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY event_time DESC, transaction_id DESC) AS rn FROM bronze),
s AS (SELECT account_id, count(*)::INT AS seq_len,
             list(coalesce(amount, 0.0) ORDER BY event_time, transaction_id) AS a,
             list(hour(event_time)::INT ORDER BY event_time, transaction_id) AS h
      FROM r WHERE rn <= 50 GROUP BY 1)
SELECT account_id, seq_len, list_concat(list_resize([]::DOUBLE[], 50 - seq_len, 0.0), a) AS amounts,
       list_concat(list_resize([]::INT[], 50 - seq_len, 0), h) AS hours,
       list_concat(list_resize([]::INT[], 50 - seq_len, 0), list_resize([]::INT[], seq_len, 1)) AS mask
FROM s"""


def kyc_as_of_transaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction with the KYC version valid at its time and the account's age."""
    return idn.kyc_as_of_transaction(load_bronze(spark, data_dir), read_kyc(spark, data_dir))


KYC_AS_OF_TRANSACTION_SQL = f"""WITH {BRONZE_SQL},
k AS (SELECT DISTINCT * FROM kyc_records),
o AS (SELECT account_id, min(kyc_date) AS open FROM kyc_records GROUP BY 1),
m AS (SELECT b.transaction_id, b.account_id, CAST(b.event_time AS DATE) AS d, k.kyc_date, k.risk_score, k.country,
             row_number() OVER (PARTITION BY b.transaction_id ORDER BY k.kyc_date DESC NULLS LAST,
                                k.customer_id DESC NULLS LAST, k.risk_score DESC NULLS LAST) AS rn
      FROM bronze b LEFT JOIN k ON k.account_id = b.account_id AND k.kyc_date <= CAST(b.event_time AS DATE))
SELECT transaction_id, m.account_id, kyc_date, risk_score, country, (d - o.open)::INT AS account_age_days
FROM m LEFT JOIN o ON o.account_id = m.account_id WHERE rn = 1"""


def enrich_with_current_kyc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current KYC record of every account seen in transactions."""
    return idn.enrich_with_current_kyc(load_bronze(spark, data_dir), load_silver_kyc(spark, data_dir))


ENRICH_WITH_CURRENT_KYC_SQL = f"""WITH {BRONZE_SQL},{ACCOUNT_KYC_SQL},
c AS (SELECT account_id, count(*)::BIGINT AS txn_count FROM bronze GROUP BY 1)
SELECT c.account_id, txn_count, k.customer_id, k.country, k.risk_score, k.employment_status, k.annual_income, k.kyc_date
FROM c LEFT JOIN acct_kyc k ON k.account_id = c.account_id"""


def mature_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud, legitimate or unknown by confirmations within 30 days, as of 2024-01-01."""
    return idn.mature_labels(load_bronze(spark, data_dir, []), read_table(spark, data_dir, "fraud_labels"),
                             "2024-01-01 00:00:00", 30)


MATURE_LABELS_SQL = f"""WITH {BRONZE_SQL},
t AS (SELECT transaction_id, event_time FROM bronze WHERE event_time < TIMESTAMPTZ '2024-01-01 00:00:00+00'),
h AS (SELECT t.transaction_id, count(*) AS n, max((l.label = 1)::INT) AS f FROM t JOIN fraud_labels l
        ON l.transaction_id = t.transaction_id AND l.confirmed_at <= TIMESTAMPTZ '2024-01-01 00:00:00+00'
       AND l.confirmed_at >= t.event_time AND l.confirmed_at <= t.event_time + INTERVAL 30 DAY GROUP BY 1)
SELECT t.transaction_id, (CASE WHEN f = 1 THEN 1
         WHEN t.event_time + INTERVAL 30 DAY <= TIMESTAMPTZ '2024-01-01 00:00:00+00' THEN 0 END)::INT AS mature_label,
       coalesce(n, 0)::BIGINT AS confirmations
FROM t LEFT JOIN h USING (transaction_id)"""


def screen_blocklist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions matching an active blocklist entry by device, IP or phone; the others are stored as clean."""
    bronze = load_bronze(spark, data_dir)
    hits = idn.screen_blocklist(bronze, read_table(spark, data_dir, "blocklist_entries"), load_silver_kyc(spark, data_dir))
    return split_flagged(bronze, hits, work_dir(spark, "blocklist"))


def split_flagged(bronze: DataFrame, hits: DataFrame, out_dir: str) -> DataFrame:
    """Stores the hits under ``flagged`` and the transactions without one under ``clean``; returns the hits."""
    hits.write.parquet(f"{out_dir}/flagged")
    flagged = bronze.sparkSession.read.parquet(f"{out_dir}/flagged")
    bronze.join(flagged, "transaction_id", "left_anti").write.parquet(f"{out_dir}/clean")
    return flagged


SCREEN_BLOCKLIST_SQL = f"""WITH {BRONZE_SQL},{SILVER_KYC_SQL},
e AS (SELECT kind, CASE kind WHEN 'device' THEN lower(trim(value)) WHEN 'ip' THEN trim(value)
                WHEN 'phone' THEN CASE WHEN length(regexp_replace(value, '[^0-9]', '', 'g')) = 10
                                       THEN regexp_replace(value, '[^0-9]', '', 'g')
                                       WHEN length(regexp_replace(value, '[^0-9]', '', 'g')) = 11
                                       THEN substr(regexp_replace(value, '[^0-9]', '', 'g'), 2, 10) END END AS k,
             listed_at, expires_at FROM blocklist_entries),
ph AS (SELECT DISTINCT account_id, phone_hash FROM silver_kyc WHERE phone_hash IS NOT NULL),
hits AS (SELECT b.transaction_id, b.account_id, 'device' AS hit FROM bronze b JOIN e ON e.kind = 'device'
           AND e.k = lower(trim(b.device_id)) AND e.listed_at <= b.event_time AND (e.expires_at IS NULL OR e.expires_at > b.event_time)
         UNION ALL SELECT b.transaction_id, b.account_id, 'ip' FROM bronze b JOIN e ON e.kind = 'ip'
           AND e.k = trim(b.ip_address) AND e.listed_at <= b.event_time AND (e.expires_at IS NULL OR e.expires_at > b.event_time)
         UNION ALL SELECT b.transaction_id, b.account_id, 'phone' FROM bronze b JOIN ph ON ph.account_id = b.account_id
           JOIN e ON e.kind = 'phone' AND e.k = ph.phone_hash AND e.listed_at <= b.event_time
           AND (e.expires_at IS NULL OR e.expires_at > b.event_time))
SELECT transaction_id, account_id, list_sort(list(DISTINCT hit)) AS hits FROM hits GROUP BY 1, 2"""


def cold_start_limits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily spend of new accounts against limits of 1,000 (days 1-6) and 5,000 (days 7-29)."""
    return idn.cold_start_limits(load_bronze(spark, data_dir, ["account_id"]), read_kyc(spark, data_dir))


COLD_START_LIMITS_SQL = f"""WITH {BRONZE_SQL},
o AS (SELECT account_id, min(kyc_date) AS open FROM kyc_records WHERE kyc_date IS NOT NULL GROUP BY 1),
t AS (SELECT b.*, greatest(1, (b.event_date - o.open) + 1) AS age_day FROM bronze b JOIN o USING (account_id))
SELECT account_id, event_date, age_day::INT AS age_day,
       coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0.0) AS spend,
       CASE WHEN age_day >= 7 THEN 5000.0 ELSE 1000.0 END AS daily_limit,
       coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0.0) > CASE WHEN age_day >= 7 THEN 5000.0 ELSE 1000.0 END AS over_limit
FROM t WHERE age_day < 30 GROUP BY account_id, event_date, age_day"""


def fuzzy_identity_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of customers with near-identical names at the same address."""
    return idn.fuzzy_identity_pairs(load_silver_kyc(spark, data_dir))


def resolve_entities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One entity id across fuzzy name matches, shared emails and shared phones."""
    silver = load_silver_kyc(spark, data_dir)
    return idn.resolve_entities(silver, idn.fuzzy_identity_pairs(silver))


def synthetic_identity_signals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """National identity tokens used under several names."""
    return idn.synthetic_identity_signals(read_kyc(spark, data_dir))


SYNTHETIC_IDENTITY_SIGNALS_SQL = """WITH k AS (SELECT ssn_hash, customer_id,
    lower(trim(regexp_replace(first_name || ' ' || last_name, '\\s+', ' ', 'g'))) AS name
  FROM kyc_records WHERE ssn_hash IS NOT NULL)
SELECT ssn_hash, count(DISTINCT name)::BIGINT AS names, count(DISTINCT customer_id)::BIGINT AS customers,
       list_sort(list(DISTINCT customer_id)) AS customer_ids
FROM k GROUP BY 1 HAVING count(DISTINCT name) > 1"""


def mule_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that receive money and send most of it on within an hour."""
    return idn.mule_accounts(read_table(spark, data_dir, "fund_transfers"))


MULE_ACCOUNTS_SQL = """WITH t AS (SELECT DISTINCT ON (transfer_id) * FROM fund_transfers ORDER BY transfer_id),
c AS (SELECT * FROM t WHERE status = 'completed' AND amount IS NOT NULL),
p AS (SELECT i.dst_account AS account_id, i.transfer_id AS in_id, o.transfer_id AS out_id, o.amount AS out_amount
      FROM c i JOIN c o ON o.src_account = i.dst_account AND o.dst_account <> o.src_account
       AND o.event_time > i.event_time AND o.event_time <= i.event_time + INTERVAL 60 MINUTE
       AND o.amount >= 0.8 * i.amount AND o.amount <= 1.0 * i.amount),
ps AS (SELECT account_id, count(DISTINCT in_id)::BIGINT AS passes FROM p GROUP BY 1),
f AS (SELECT account_id, sum(out_amount) AS forwarded FROM (SELECT DISTINCT account_id, out_id, out_amount FROM p) GROUP BY 1),
r AS (SELECT dst_account AS account_id, sum(amount) AS received FROM c GROUP BY 1)
SELECT account_id, passes, received, forwarded FROM ps JOIN r USING (account_id) JOIN f USING (account_id)
WHERE passes >= 3"""


def coordinated_logins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account pairs that repeatedly log in within the same minute."""
    return idn.coordinated_logins(read_table(spark, data_dir, "login_events"))


COORDINATED_LOGINS_SQL = """WITH l AS (SELECT DISTINCT account_id, date_trunc('minute', event_time) AS minute FROM login_events),
ok AS (SELECT minute FROM l GROUP BY 1 HAVING count(*) <= 200),
m AS (SELECT * FROM l WHERE minute IN (SELECT minute FROM ok))
SELECT a.account_id AS account_a, b.account_id AS account_b, count(*)::BIGINT AS shared_minutes
FROM m a JOIN m b ON a.minute = b.minute AND a.account_id < b.account_id
GROUP BY 1, 2 HAVING count(*) >= 3"""


def rule_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fallback rules when the model is unavailable: crowded device, velocity spike, fast location change."""
    bronze = load_bronze(spark, data_dir, ["account_id", "device_id", "geo_location"])
    return rule_score(fe.device_reuse_feature(bronze), fe.velocity_features(bronze), fe.location_anomaly(bronze))


def rule_score(reuse: DataFrame, velocity: DataFrame, location: DataFrame, crowd: int = 20) -> DataFrame:
    """Sorted fired rule names per transaction, their count and a review-or-approve decision."""
    j = reuse.join(velocity, "transaction_id").join(location, "transaction_id")
    rules = F.array_compact(F.array(
        F.when(F.col("other_accounts_7d") + 1 > crowd, F.lit("crowded_device")),
        F.when(F.coalesce(F.col("fast_change"), F.lit(False)), F.lit("fast_location_change")),
        F.when(F.col("spike"), F.lit("velocity_spike"))))
    out = j.select("transaction_id", F.array_sort(rules).alias("rules"))
    return out.select("transaction_id", "rules", F.size("rules").cast("int").alias("rule_count"),
                      F.when(F.size("rules") > 0, "review").otherwise("approve").alias("decision"))


def confirmed_fraud_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier transactions, and earlier ones already confirmed as fraud, of each transaction's merchant, device and account."""
    return fe.confirmed_fraud_history(load_bronze(spark, data_dir), read_table(spark, data_dir, "fraud_labels"))


KNOWN_FRAUD_SQL = f"""{BRONZE_SQL},
known AS (SELECT transaction_id, min(confirmed_at) AS known_from FROM fraud_labels WHERE label = 1 GROUP BY 1),
txn AS (SELECT b.*, known_from FROM bronze b LEFT JOIN known USING (transaction_id))"""


def _history_sql(name: str) -> str:
    return f"""{name} AS (SELECT b.transaction_id, count(h.transaction_id)::BIGINT AS {name}_txns,
    count(*) FILTER (WHERE h.known_from < b.event_time)::BIGINT AS {name}_fraud
  FROM txn b LEFT JOIN txn h ON h.{name}_id = b.{name}_id AND h.event_time < b.event_time GROUP BY 1)"""


CONFIRMED_FRAUD_HISTORY_SQL = f"""WITH {KNOWN_FRAUD_SQL},
{_history_sql("merchant")},
{_history_sql("device")},
{_history_sql("account")}
SELECT * FROM merchant JOIN device USING (transaction_id) JOIN account USING (transaction_id)"""


def onboarding_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk tier of each account at its first transaction, from its identity, its device and links to confirmed fraud."""
    return idn.onboarding_risk(load_bronze(spark, data_dir), read_kyc(spark, data_dir), read_table(spark, data_dir, "fraud_labels"))


def _linked_fraud_sql(name: str, key: str) -> str:
    return f"""{name} AS (SELECT f.account_id, count(DISTINCT u.account_id)::BIGINT AS {name} FROM firsts f
  JOIN txn u ON u.{key} = f.{key} AND u.event_time < f.event_time AND u.account_id <> f.account_id
  JOIN txn p ON p.account_id = u.account_id AND p.known_from < f.event_time GROUP BY 1)"""


ONBOARDING_RISK_SQL = f"""WITH {KNOWN_FRAUD_SQL},
risks AS ({KYC_AS_OF_TRANSACTION_SQL}),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY event_time, transaction_id) AS rn FROM txn)
           WHERE rn = 1),
{_linked_fraud_sql("device_fraud", "device_id")},
{_linked_fraud_sql("ip_fraud", "ip_address")}
SELECT f.account_id, f.transaction_id, r.risk_score AS kyc_risk,
       CASE WHEN f.device_id IS NOT NULL
            THEN EXISTS (SELECT 1 FROM txn e WHERE e.device_id = f.device_id AND e.event_time < f.event_time) END AS known_device,
       coalesce(device_fraud, 0) AS device_fraud, coalesce(ip_fraud, 0) AS ip_fraud,
       CASE WHEN coalesce(device_fraud, 0) + coalesce(ip_fraud, 0) > 0 THEN 'elevated' ELSE 'medium' END AS tier
FROM firsts f JOIN risks r USING (transaction_id) LEFT JOIN device_fraud d ON d.account_id = f.account_id
LEFT JOIN ip_fraud i ON i.account_id = f.account_id"""
