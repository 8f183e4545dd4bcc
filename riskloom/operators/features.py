"""Point-in-time features per transaction and login.

Every history frame ends one microsecond before the event (``rangeBetween(-d, -1)`` on
``unix_micros``), so rows with equal timestamps never see each other and adding later
rows never changes an earlier feature. Per-account frames partition by account. Frames
keyed by a merchant or device, where one key may hold a large share of all rows (the
busiest merchant, a shared kiosk), use ``count_before``: a running count split by time
bucket, so a hot key is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import (MICROS_PER_DAY, MICROS_PER_HOUR, micros, safe_ratio, trim_upper)

HOUR_BUCKET = MICROS_PER_HOUR


def count_before(events: DataFrame, queries: DataFrame, key: str, weights: list[str],
                 bucket_micros: int = HOUR_BUCKET) -> DataFrame:
    """For each query row (key, ts, qid), the sums of event weights with the same key and
    ``ts`` strictly earlier.

    ``events`` holds (key, ts, weights...), ``queries`` (key, ts, qid); ``ts`` is in
    microseconds. Sums of whole earlier buckets come from a per-(key, bucket) table
    with a running sum over buckets; the rest from a window partitioned by
    (key, bucket), so no single task sees all rows of a hot key.
    """
    ev = events.select(key, "ts", *[F.col(w).cast("long").alias(w) for w in weights],
                       F.lit(None).cast("string").alias("qid"))
    qs = queries.select(key, "ts", *[F.lit(0).cast("long").alias(w) for w in weights], F.col("qid").cast("string"))
    allrows = ev.unionByName(qs).withColumn("_b", F.floor(F.col("ts") / bucket_micros).cast("long"))
    per_bucket = ev.withColumn("_b", F.floor(F.col("ts") / bucket_micros).cast("long")).groupBy(key, "_b").agg(
        *[F.sum(w).alias(f"_bs_{w}") for w in weights])
    # Buckets that hold only queries still need an offset: take every (key, bucket) of the queries too.
    qb = qs.select(key, F.floor(F.col("ts") / bucket_micros).cast("long").alias("_b")).distinct()
    buckets = qb.join(per_bucket, [key, "_b"], "full").fillna(0, [f"_bs_{w}" for w in weights])
    wb = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.select(key, "_b", *[F.coalesce(F.sum(f"_bs_{w}").over(wb), F.lit(0)).alias(f"_off_{w}")
                                          for w in weights])
    wi = Window.partitionBy(key, "_b").orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
    within = allrows.select("qid", key, "_b", *[F.coalesce(F.sum(w).over(wi), F.lit(0)).alias(f"_in_{w}")
                                                for w in weights]).where(F.col("qid").isNotNull())
    out = within.join(offsets, [key, "_b"], "inner")
    return out.select("qid", *[(F.col(f"_in_{w}") + F.col(f"_off_{w}")).alias(w) for w in weights])


def _history(key: str, lo_micros: int | None, hi: int = -1) -> Window:
    lo = Window.unboundedPreceding if lo_micros is None else -lo_micros
    return Window.partitionBy(key).orderBy("_t").rangeBetween(lo, hi)


def rolling_amounts(bronze: DataFrame, days: tuple[int, ...] = (7, 30, 90), keep: list[str] | None = None) -> DataFrame:
    """Per transaction and window d: count, sum, mean and sample deviation of the account's
    strictly earlier amounts in [t - d, t). Columns named in ``keep`` come along, which spares a join."""
    df = bronze.withColumn("_t", micros("event_time"))
    cols = []
    for d in days:
        w = _history("account_id", d * MICROS_PER_DAY)
        cols += [F.count(F.lit(1)).over(w).alias(f"count_{d}d"),
                 F.coalesce(F.sum("amount").over(w), F.lit(0.0)).alias(f"sum_{d}d"),
                 F.avg("amount").over(w).alias(f"mean_{d}d"),
                 F.stddev_samp("amount").over(w).alias(f"std_{d}d")]
    return df.select("transaction_id", *(keep or []), *cols)


def velocity_features(bronze: DataFrame, spike_ratio: float = 5.0, keep: list[str] | None = None) -> DataFrame:
    """Seconds since the account's previous transaction, 1-hour and 24-hour counts, amount
    relative to the 30-day mean and a spike flag. Columns named in ``keep`` come along."""
    df = bronze.withColumn("_t", micros("event_time"))
    prev = F.max("_t").over(_history("account_id", None))
    mean30 = F.avg("amount").over(_history("account_id", 30 * MICROS_PER_DAY))
    ratio = F.when((mean30 != 0) & F.col("amount").isNotNull(), F.col("amount") / mean30)
    out = df.select("transaction_id", *(keep or []), ((F.col("_t") - prev) / 1e6).alias("secs_since_last"),
                    F.count(F.lit(1)).over(_history("account_id", MICROS_PER_HOUR)).alias("count_1h"),
                    F.count(F.lit(1)).over(_history("account_id", 24 * MICROS_PER_HOUR)).alias("count_24h"),
                    ratio.alias("amount_ratio"))
    return out.withColumn("spike", F.coalesce(F.col("amount_ratio") > spike_ratio, F.lit(False)))


def device_reuse_feature(bronze: DataFrame, days: int = 7) -> DataFrame:
    """Distinct other accounts seen on the same device in [t - days, t) before each transaction.

    Each (device, account) history becomes merged activity intervals (s, s + days]; the
    accounts active at t are the intervals started before t minus those ended before t,
    both counted with ``count_before``. The row's own account is subtracted when it was
    active. A null device gives 0.
    """
    span = days * MICROS_PER_DAY
    rows = bronze.select("transaction_id", "account_id", "device_id", micros("event_time").alias("_t"))
    dev = rows.where(F.col("device_id").isNotNull())
    w_pair = Window.partitionBy("device_id", "account_id").orderBy("_t")
    prev = F.lag("_t").over(w_pair)
    islands = dev.select("device_id", "account_id", "_t",
                         F.when(prev.isNull() | (F.col("_t") > prev + span), 1).otherwise(0).alias("_new"))
    islands = islands.withColumn("_island", F.sum("_new").over(w_pair.rowsBetween(Window.unboundedPreceding, 0)))
    intervals = islands.groupBy("device_id", "account_id", "_island").agg(
        F.min("_t").alias("_start"), (F.max("_t") + span).alias("_end"))
    events = intervals.select("device_id", F.col("_start").alias("ts"), F.lit(1).alias("starts"), F.lit(0).alias("ends")) \
        .unionByName(intervals.select("device_id", F.col("_end").alias("ts"), F.lit(0).alias("starts"),
                                      F.lit(1).alias("ends")))
    queries = dev.select("device_id", F.col("_t").alias("ts"), F.col("transaction_id").alias("qid"))
    active = count_before(events, queries, "device_id", ["starts", "ends"])
    own = dev.select("transaction_id", F.when(F.max("_t").over(
        Window.partitionBy("device_id", "account_id").orderBy("_t").rangeBetween(-span, -1)).isNotNull(), 1)
        .otherwise(0).alias("_own"))
    per = active.join(own, active["qid"] == own["transaction_id"]).select(
        "transaction_id", (F.col("starts") - F.col("ends") - F.col("_own")).alias("other_accounts_7d"))
    return (rows.select("transaction_id").join(per, "transaction_id", "left")
            .select("transaction_id", F.coalesce(F.col("other_accounts_7d"), F.lit(0)).cast("long")
                    .alias("other_accounts_7d")))


def merchant_target_encoding(bronze: DataFrame) -> DataFrame:
    """Per transaction with a merchant: count and fraud rate of the merchant's strictly earlier
    labelled transactions (no smoothing, no label delay)."""
    rows = bronze.where(F.col("merchant_id").isNotNull()).select(
        "transaction_id", "merchant_id", "is_fraud", micros("event_time").alias("ts"))
    events = rows.where(F.col("is_fraud").isNotNull()).select(
        "merchant_id", "ts", F.lit(1).alias("n"), F.col("is_fraud").alias("f"))
    prior = count_before(events, rows.select("merchant_id", "ts", F.col("transaction_id").alias("qid")),
                         "merchant_id", ["n", "f"])
    return (rows.select("transaction_id", "merchant_id")
            .join(prior.withColumnRenamed("qid", "transaction_id"), "transaction_id", "inner")
            .select("transaction_id", "merchant_id", F.col("n").cast("long").alias("prior_n"),
                    safe_ratio(F.col("f"), F.col("n")).alias("merchant_fraud_rate")))


def fraud_known_from(bronze: DataFrame, confirmations: DataFrame) -> DataFrame:
    """(transaction_id, known_from): when each transaction with a confirmation of fraud was first known to be one.

    Later confirmations, also to the contrary, change nothing.
    """
    first = confirmations.where(F.col("label") == 1).groupBy("transaction_id").agg(F.min("confirmed_at").alias("known_from"))
    return first.join(bronze.select("transaction_id"), "transaction_id", "left_semi")


def confirmed_fraud_history(bronze: DataFrame, confirmations: DataFrame) -> DataFrame:
    """Per transaction: earlier transactions of its merchant, its device and its account, and those of them that were
    confirmed as fraud by then. The label in ``bronze`` is not used.

    A transaction has two clocks: it is seen from its event on, and known as fraud from its first confirmation on, but not
    before it happened. Each clock gives events for the running counts of ``count_before``, so busy merchants and
    shared devices are spread over many tasks. A null id has no history.
    """
    rows = bronze.select("transaction_id", "merchant_id", "device_id", "account_id", "event_time").join(
        fraud_known_from(bronze, confirmations), "transaction_id", "left")
    result = bronze.select("transaction_id")
    for name in ("merchant", "device", "account"):
        key = f"{name}_id"
        keyed = rows.where(F.col(key).isNotNull())
        seen = keyed.select(key, micros("event_time").alias("ts"), F.lit(1).alias("txns"), F.lit(0).alias("fraud"))
        known = keyed.where("known_from is not null").select(
            key, micros(F.greatest("event_time", "known_from")).alias("ts"), F.lit(0).alias("txns"), F.lit(1).alias("fraud"))
        counts = count_before(seen.unionByName(known), keyed.select(key, micros("event_time").alias("ts"), F.col(
            "transaction_id").alias("qid")), key, ["txns", "fraud"])
        result = result.join(counts.select(F.col("qid").alias("transaction_id"), F.col("txns").alias(f"{name}_txns"),
                                           F.col("fraud").alias(f"{name}_fraud")), "transaction_id", "left")
    return result.select("transaction_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in result.columns[1:]])


def login_features(logins: DataFrame) -> DataFrame:
    """Per login: the account's logins in the previous 24 hours, failures in the previous hour and
    whether the device is new to the account."""
    df = logins.dropDuplicates(["login_id"]).select(
        "login_id", "account_id", "device_id", "failed", micros("event_time").alias("_t"))
    seen = F.count(F.lit(1)).over(Window.partitionBy("account_id", "device_id").orderBy("_t")
                                  .rangeBetween(Window.unboundedPreceding, -1))
    return df.select("login_id", "account_id",
                     F.count(F.lit(1)).over(_history("account_id", 24 * MICROS_PER_HOUR)).alias("logins_24h"),
                     F.coalesce(F.sum("failed").over(_history("account_id", MICROS_PER_HOUR)), F.lit(0))
                     .cast("long").alias("failures_1h"),
                     F.when(F.col("device_id").isNotNull(), seen == 0).alias("new_device"))


def _entropy(df: DataFrame, key: str, value: F.Column, name: str) -> DataFrame:
    counts = df.where(value.isNotNull()).groupBy(key, value.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    tot = F.sum("_c").over(Window.partitionBy(key))
    p = F.col("_c") / tot
    return counts.select(key, (-p * F.log2(p)).alias("_h")).groupBy(key).agg(F.sum("_h").alias(name))


def activity_entropy(bronze: DataFrame) -> DataFrame:
    """Shannon entropy (bits) of each account's UTC transaction hours and normalised locations."""
    n = bronze.groupBy("account_id").agg(F.count(F.lit(1)).alias("n"))
    hours = _entropy(bronze, "account_id", F.hour("event_time"), "hour_entropy")
    geos = _entropy(bronze, "account_id", trim_upper("geo_location"), "geo_entropy")
    return n.join(hours, "account_id", "left").join(geos, "account_id", "left").select(
        "account_id", "n", F.coalesce(F.col("hour_entropy"), F.lit(0.0)).alias("hour_entropy"), "geo_entropy")


def location_anomaly(bronze: DataFrame, within_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """First use of a location by the account, and a change of location within an hour of the
    account's previous located transaction."""
    df = bronze.select("transaction_id", "account_id", trim_upper("geo_location").alias("loc"),
                       micros("event_time").alias("_t"))
    seen = F.count(F.lit(1)).over(Window.partitionBy("account_id", "loc").orderBy("_t")
                                  .rangeBetween(Window.unboundedPreceding, -1))
    last = F.last(F.when(F.col("loc").isNotNull(), F.struct(F.col("_t").alias("t"), F.col("loc").alias("l"))),
                  ignorenulls=True).over(_history("account_id", None))
    out = df.select("transaction_id", "loc", "_t", F.when(F.col("loc").isNotNull(), seen == 0).alias("new_location"),
                    last.alias("_prev"))
    fast = F.when(F.col("loc").isNull(), F.lit(None).cast("boolean")).otherwise(F.coalesce(
        (F.col("_t") - F.col("_prev.t") <= within_micros) & (F.col("_prev.l") != F.col("loc")), F.lit(False)))
    return out.select("transaction_id", "new_location", fast.alias("fast_change"))


def account_sequences(bronze: DataFrame, length: int = 50) -> DataFrame:
    """Each account's last ``length`` transactions, oldest first, padded at the front with a mask.

    ``row_number() <= length`` keeps at most ``length`` rows per account before the
    lists are built, so no account's whole history is collected.
    """
    w = Window.partitionBy("account_id").orderBy(F.col("event_time").desc(), F.col("transaction_id").desc())
    last = bronze.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= length)
    seq = last.groupBy("account_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("event_time").alias("t"), F.col("transaction_id").alias("id"),
        F.coalesce(F.col("amount"), F.lit(0.0)).alias("a"), F.hour("event_time").alias("h")))).alias("s"))
    n = F.size("s")
    pad = F.lit(length) - n
    return seq.select(
        "account_id", n.cast("int").alias("seq_len"),
        F.concat(F.array_repeat(F.lit(0.0), pad), F.transform("s", lambda x: x["a"])).alias("amounts"),
        F.concat(F.array_repeat(F.lit(0), pad), F.transform("s", lambda x: x["h"])).alias("hours"),
        F.concat(F.array_repeat(F.lit(0), pad), F.array_repeat(F.lit(1), n)).alias("mask"))
