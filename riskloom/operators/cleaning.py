"""Cleaning, deduplication, validation, sampling and splitting of raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import normalize_phone, normalize_text, unit_hash, utc_date
from riskloom.sources.schemas import KYC_COLUMNS, TRANSACTION_COLUMNS


def keep_latest(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """One row per key: the greatest by ``order_by`` (descending, nulls lowest).

    Remaining ties are broken on every other column in column order, also
    descending with nulls lowest, so exact copies collapse to one row and the
    result never depends on partitioning. Rows with a null key would collapse into one;
    leave them out with ``reject_null_keys`` first.

    Spark plans ``row_number() = 1`` with a partial per-partition limit before the
    shuffle, so most copies are dropped map-side.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    order = [F.col(c).desc_nulls_last() for c in order_by + rest]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def reject_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose keys are all present. The quality report of the raw table counts the others.

    The conditions are those that Spark adds by itself before joins on a key, so that both forms share one shuffle.
    """
    for key in keys:
        df = df.where(F.col(key).isNotNull())
    return df


def derive_event_date(df: DataFrame) -> DataFrame:
    """Fill a missing event_date with the UTC date of event_time; stored dates are kept."""
    if "event_date" not in df.columns:
        return df.withColumn("event_date", utc_date("event_time"))
    return df.withColumn("event_date", F.coalesce(F.col("event_date"), utc_date("event_time")))


BRONZE_CORE = ["transaction_id", "amount", "event_time", "event_date", "is_fraud"]


def bronze_transactions(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Bronze transactions: one row per transaction_id, dated.

    The latest event_time wins (corrected re-sends arrive later); ties go to the
    larger label, then the larger amount, then the remaining columns.

    ``columns`` narrows the result to the core columns and those named, so that the others are neither
    read nor shuffled. They then don't break ties either, which matters only for rows of one
    transaction that agree on time, label and amount and differ elsewhere.
    """
    kept = [c for c in TRANSACTION_COLUMNS if columns is None or c in BRONZE_CORE or c in columns]
    present = raw if columns is None else raw.select(*[c for c in kept if c in raw.columns])
    latest = keep_latest(reject_null_keys(present, ["transaction_id"]), ["transaction_id"],
                         ["event_time", "is_fraud", "amount"])
    return derive_event_date(latest).select(*kept)


def clean_kyc_phones(kyc: DataFrame, column: str = "phone_hash") -> DataFrame:
    return kyc.withColumn(column, normalize_phone(column))


def current_kyc(kyc: DataFrame) -> DataFrame:
    """Silver KYC: phones cleaned, then one row per (customer_id, account_id), latest kyc_date."""
    cleaned = clean_kyc_phones(kyc)
    return keep_latest(cleaned, ["customer_id", "account_id"], ["kyc_date"]).select(*KYC_COLUMNS)


def account_kyc(silver_kyc: DataFrame) -> DataFrame:
    """One silver row per account: latest kyc_date (nulls lowest), ties to the larger customer_id."""
    return keep_latest(silver_kyc, ["account_id"], ["kyc_date", "customer_id"])


def validate_transactions(raw: DataFrame) -> DataFrame:
    """Every input row with ``reasons`` (sorted failed checks) and ``valid``."""
    cur = F.upper(F.trim(F.col("currency")))
    checks = [
        ("bad_currency", F.col("currency").isNull() | ~cur.rlike("^[A-Z]{3}$")),
        ("bad_label", F.col("is_fraud").isNotNull() & ~F.col("is_fraud").isin(0, 1)),
        ("date_mismatch", F.col("event_date").isNotNull() & (F.col("event_date") != utc_date("event_time"))),
        ("negative_amount", F.col("amount") < 0),
        ("null_amount", F.col("amount").isNull()),
        ("null_event_date", F.col("event_date").isNull()),
        ("null_label", F.col("is_fraud").isNull()),
    ]
    reasons = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]))
    return (raw.withColumn("reasons", F.array_sort(reasons))
            .withColumn("valid", F.size("reasons") == 0))


def sample_by_key(df: DataFrame, key: str, rate: float | F.Column, seed: int = 42) -> DataFrame:
    """Rows whose key draw falls below ``rate``; repeatable for a key and seed."""
    return df.where(unit_hash(key, seed) < rate)


def sample_to_size(df: DataFrame, key: str, n: int = 100_000, seed: int = 42) -> DataFrame:
    """About ``n`` rows: all when the table is no larger, else a key-hash sample at n / total."""
    total = df.count()
    if total <= n:
        return df
    return sample_by_key(df, key, n / total, seed)


def stratified_fraud_sample(df: DataFrame, key: str = "transaction_id", fraction: float = 0.1,
                            seed: int = 42) -> DataFrame:
    """All fraud rows and a key-hash ``fraction`` of legitimate rows; null labels drop."""
    return df.where((F.col("is_fraud") == 1) | ((F.col("is_fraud") == 0) & (unit_hash(key, seed) < fraction)))


def downsample_negatives(df: DataFrame, key: str = "transaction_id", ratio: float = 10.0,
                         seed: int = 42) -> DataFrame:
    """All positives and about ``ratio`` negatives per positive, by key hash."""
    labelled = df.where(F.col("is_fraud").isNotNull())
    counts = labelled.agg(F.count_if(F.col("is_fraud") == 1).alias("p"),
                          F.count_if(F.col("is_fraud") == 0).alias("n")).first()
    rate = 1.0 if counts["n"] == 0 else min(1.0, ratio * counts["p"] / counts["n"])
    return labelled.where((F.col("is_fraud") == 1) | (unit_hash(key, seed) < rate))


def holdout_flag(df: DataFrame, key: str = "account_id", fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Adds ``holdout``: whole keys (accounts) are held out together."""
    return df.withColumn("holdout", unit_hash(key, seed) < fraction)


def random_split(df: DataFrame, key: str = "id", test: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``side``: 'test' for a key-hash share ``test`` of keys, else 'train'."""
    return df.withColumn("side", F.when(unit_hash(key, seed) < test, "test").otherwise("train"))


def time_split(df: DataFrame, train_end: str = "2023-09-30", test_start: str = "2023-12-01",
               date_col: str = "event_date") -> DataFrame:
    """Adds ``split``: train up to ``train_end``, test from ``test_start``, validation between."""
    d = F.col(date_col)
    return df.withColumn("split", F.when(d <= F.lit(train_end).cast("date"), "train")
                         .when(d >= F.lit(test_start).cast("date"), "test")
                         .when(d.isNotNull(), "validation"))


def rolling_month_folds(df: DataFrame, year: int = 2023, train_months: int = 3, folds: int = 9,
                        key: str = "transaction_id", date_col: str = "event_date") -> DataFrame:
    """Walk-forward folds: fold k trains on months k..k+train-1 and validates on the next.

    Each row is exploded only into the folds that contain its month, so no fold
    table is joined and the output is at most (train + 1) times the input.
    """
    m = F.month(date_col)
    in_year = df.where(F.year(date_col) == year).select(key, m.alias("_m"))
    lo = F.greatest(F.lit(1), F.col("_m") - train_months)
    hi = F.least(F.lit(folds), F.col("_m"))
    exploded = in_year.where(lo <= hi).withColumn("fold", F.explode(F.sequence(lo, hi)))
    role = F.when(F.col("_m") == F.col("fold") + train_months, "validate").otherwise("train")
    return exploded.select(F.col("fold").cast("int"), key, role.alias("role"))


def apply_retention(df: DataFrame, as_of: str, months: int = 25, date_col: str = "event_date") -> DataFrame:
    """Rows dated on or after ``as_of`` minus ``months`` and before ``as_of``."""
    end = F.lit(as_of).cast("date")
    return df.where((F.col(date_col) >= F.add_months(end, -months)) & (F.col(date_col) < end))


PII_COLUMNS = ["first_name", "last_name", "email", "phone_hash", "address", "ssn_hash"]


def tokenize_pii(df: DataFrame, key: str, columns: list[str] = PII_COLUMNS) -> DataFrame:
    """Replace personal columns with keyed one-way tokens of their trimmed, lower-cased values.

    The token is SHA-256 of the secret key and the normalised value, so equal values
    share a token across rows and runs while the value is not recoverable without
    the key. Nulls stay null.
    """
    out = df
    for c in columns:
        norm = F.lower(F.trim(F.col(c)))
        out = out.withColumn(c, F.when(norm.isNotNull(), F.sha2(F.concat(F.lit(key + "\u0001"), norm), 256)))
    return out


def normalized_name(first: str = "first_name", last: str = "last_name") -> F.Column:
    """first + ' ' + last, trimmed, lower-cased, inner white space collapsed."""
    return normalize_text(F.concat(F.col(first), F.lit(" "), F.col(last)))
