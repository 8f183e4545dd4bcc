"""Identity joins and matching: point-in-time KYC, current KYC lookup, label maturity, blocklist
screening, cold-start limits, fuzzy identity pairs, entity resolution, synthetic identities,
money mules and coordinated logins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import (MICROS_PER_MINUTE, micros, normalize_phone, normalize_text, utc_date)
from riskloom.operators.cleaning import account_kyc, normalized_name
from riskloom.operators.features import count_before, fraud_known_from
from riskloom.operators.graph import connected_components


def kyc_as_of_transaction(bronze: DataFrame, kyc: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each transaction with the KYC version valid on its UTC date and the account's age.

    An as-of join without a range join: transactions and KYC versions of an account are
    unioned and ordered by date (versions before transactions on the same date, the
    preferred version last); each transaction takes the last version seen so far.
    Columns of ``bronze`` named in ``keep`` come along.
    """
    versions = kyc.dropDuplicates().where(F.col("kyc_date").isNotNull())
    opening = kyc.groupBy("account_id").agg(F.min("kyc_date").alias("_open"))
    v = versions.select("account_id", F.col("kyc_date").alias("_d"), F.lit(0).alias("_kind"),
                        F.lit(None).cast("string").alias("transaction_id"),
                        F.struct("kyc_date", "risk_score", "country").alias("_v"),
                        F.col("customer_id").alias("_c"), F.col("risk_score").alias("_r"))
    t = bronze.select("account_id", utc_date("event_time").alias("_d"), F.lit(1).alias("_kind"), "transaction_id",
                      F.lit(None).cast("struct<kyc_date:date,risk_score:double,country:string>").alias("_v"),
                      F.lit(None).cast("string").alias("_c"), F.lit(None).cast("double").alias("_r"), *(keep or []))
    w = (Window.partitionBy("account_id")
         .orderBy("_d", "_kind", F.col("_c").asc_nulls_first(), F.col("_r").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, 0))
    merged = v.unionByName(t, allowMissingColumns=True).withColumn("_cur", F.last("_v", ignorenulls=True).over(w)).where(F.col("_kind") == 1)
    return merged.join(opening, "account_id", "left").select(
        "transaction_id", "account_id", F.col("_cur.kyc_date").alias("kyc_date"),
        F.col("_cur.risk_score").alias("risk_score"), F.col("_cur.country").alias("country"),
        F.datediff(F.col("_d"), F.col("_open")).cast("int").alias("account_age_days"), *(keep or []))


def enrich_with_current_kyc(bronze: DataFrame, silver_kyc: DataFrame) -> DataFrame:
    """Every account seen in transactions with its transaction count and current KYC attributes."""
    counts = bronze.groupBy("account_id").agg(F.count(F.lit(1)).alias("txn_count"))
    cur = account_kyc(silver_kyc).select("account_id", "customer_id", "country", "risk_score", "employment_status",
                                         "annual_income", "kyc_date")
    return counts.join(cur, "account_id", "left").select(
        "account_id", "txn_count", "customer_id", "country", "risk_score", "employment_status", "annual_income",
        "kyc_date")


def mature_labels(bronze: DataFrame, confirmations: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Fraud (1), legitimate (0) or unknown (null) by confirmations within ``days`` of the event,
    as known at ``as_of``."""
    cutoff = F.lit(as_of).cast("timestamp")
    window = F.expr(f"INTERVAL {days} DAYS")
    txns = bronze.where(F.col("event_time") < cutoff).select("transaction_id", "event_time")
    conf = confirmations.where(F.col("confirmed_at") <= cutoff).select("transaction_id", "label", "confirmed_at")
    hits = (txns.join(conf, "transaction_id", "inner")
            .where((F.col("confirmed_at") >= F.col("event_time")) & (F.col("confirmed_at") <= F.col("event_time") + window))
            .groupBy("transaction_id").agg(F.count(F.lit(1)).alias("confirmations"),
                                           F.max((F.col("label") == 1).cast("int")).alias("_fraud")))
    out = txns.join(hits, "transaction_id", "left")
    label = (F.when(F.col("_fraud") == 1, 1).when(F.col("event_time") + window <= cutoff, 0))
    return out.select("transaction_id", label.cast("int").alias("mature_label"),
                      F.coalesce(F.col("confirmations"), F.lit(0)).cast("long").alias("confirmations"))


def screen_blocklist(bronze: DataFrame, blocklist: DataFrame, silver_kyc: DataFrame) -> DataFrame:
    """Transactions whose device, IP or account phone is on the blocklist at event time,
    with the sorted kinds that matched."""
    entries = blocklist.select("kind", "value", "listed_at", "expires_at")
    dev = entries.where(F.col("kind") == "device").select(F.lower(F.trim("value")).alias("_k"), "listed_at", "expires_at")
    ip = entries.where(F.col("kind") == "ip").select(F.trim("value").alias("_k"), "listed_at", "expires_at")
    phone = entries.where(F.col("kind") == "phone").select(normalize_phone("value").alias("_k"), "listed_at", "expires_at")
    phones = silver_kyc.where(F.col("phone_hash").isNotNull()).select("account_id", F.col("phone_hash").alias("_k")).distinct()
    t = bronze.select("transaction_id", "account_id", "device_id", "ip_address", "event_time")

    def active(df):
        return df.where((F.col("listed_at") <= F.col("event_time"))
                        & (F.col("expires_at").isNull() | (F.col("expires_at") > F.col("event_time"))))

    d_hits = active(t.withColumn("_k", F.lower(F.trim("device_id"))).join(dev, "_k")).select(
        "transaction_id", "account_id", F.lit("device").alias("hit"))
    i_hits = active(t.withColumn("_k", F.trim("ip_address")).join(ip, "_k")).select(
        "transaction_id", "account_id", F.lit("ip").alias("hit"))
    p_hits = active(t.join(phones, "account_id").join(phone, "_k")).select(
        "transaction_id", "account_id", F.lit("phone").alias("hit"))
    return (d_hits.unionByName(i_hits).unionByName(p_hits).groupBy("transaction_id", "account_id")
            .agg(F.array_sort(F.collect_set("hit")).alias("hits")))


def cold_start_limits(bronze: DataFrame, kyc: DataFrame, limits: tuple[tuple[int, float], ...] = ((1, 1000.0), (7, 5000.0)),
                      horizon_days: int = 30) -> DataFrame:
    """Daily spend of accounts younger than ``horizon_days`` against their age-based daily limit."""
    opening = kyc.where(F.col("kyc_date").isNotNull()).groupBy("account_id").agg(F.min("kyc_date").alias("_open"))
    t = bronze.join(opening, "account_id", "inner").withColumn(
        "age_day", F.greatest(F.lit(1), F.datediff("event_date", "_open") + 1))
    limit = F.lit(None).cast("double")
    for start, value in sorted(limits):
        limit = F.when(F.col("age_day") >= start, F.lit(value)).otherwise(limit)
    t = t.where(F.col("age_day") < horizon_days).withColumn("daily_limit", limit)
    per = t.groupBy("account_id", "event_date", "age_day", "daily_limit").agg(
        F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), F.lit(0.0)).alias("spend"))
    return per.select("account_id", "event_date", F.col("age_day").cast("int"), "spend", "daily_limit",
                      (F.col("spend") > F.col("daily_limit")).alias("over_limit"))


def onboarding_risk(bronze: DataFrame, kyc: DataFrame, confirmations: DataFrame) -> DataFrame:
    """Risk tier of each account at its first transaction: its identity's risk, whether its device was seen before, and
    how many accounts with confirmed fraud used the same device or IP address before.

    An account counts for a device from the later of two times on: its first use of the device and the first
    confirmation of fraud on any of its transactions. So nothing that happens or becomes known later changes a result. Running counts
    spread crowded devices and gateways over many tasks.
    """
    first = bronze.groupBy("account_id").agg(F.min_by(F.struct("transaction_id", "device_id", "ip_address", "event_time"), F.struct(
        "event_time", "transaction_id")).alias("t")).select("account_id", "t.*")
    risk = kyc_as_of_transaction(first, kyc).select("account_id", F.col("risk_score").alias("kyc_risk"))
    device_seen = bronze.groupBy("device_id").agg(F.min("event_time").alias("_seen"))
    fraudulent = bronze.select("transaction_id", "account_id").join(
        fraud_known_from(bronze, confirmations), "transaction_id").groupBy("account_id").agg(F.min("known_from").alias("_known"))
    result = first.join(risk, "account_id").join(device_seen, "device_id", "left")
    for name, key in (("device_fraud", "device_id"), ("ip_fraud", "ip_address")):
        used = bronze.where(F.col(key).isNotNull()).groupBy("account_id", key).agg(F.min("event_time").alias("_used"))
        links = used.join(fraudulent, "account_id").select(key, micros(F.greatest("_used", "_known")).alias("ts"), F.lit(1).alias(name))
        asked = first.where(F.col(key).isNotNull()).select(key, micros("event_time").alias("ts"), F.col("account_id").alias("qid"))
        result = result.join(count_before(links, asked, key, [name]).withColumnRenamed("qid", "account_id"), "account_id", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("device_fraud", "ip_fraud")]
    return result.select(
        "account_id", "transaction_id", "kyc_risk",
        F.when(F.col("device_id").isNotNull(), F.col("_seen") < F.col("event_time")).alias("known_device"), *counts).withColumn(
        "tier", F.when((F.col("device_fraud") > 0) | (F.col("ip_fraud") > 0), "elevated").otherwise("medium"))


def deletion_variants(c: F.Column, k: int = 2) -> F.Column:
    """Every string obtained by deleting up to ``k`` characters; two strings within edit distance
    k share at least one variant, so exact joins on variants find every close pair."""
    out = F.array(c)
    for _ in range(k):
        out = F.array_distinct(F.concat(out, F.flatten(F.transform(out, lambda s: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(s), F.lit(1))),
            lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.lit(1 << 20))))))))
    return out


def fuzzy_identity_pairs(silver_kyc: DataFrame, max_distance: int = 2, crowded: int = 64) -> DataFrame:
    """Pairs of customers at the same normalised address and zip whose normalised names are
    within ``max_distance`` edits.

    At addresses with up to ``crowded`` names all pairs are compared. At others, candidates come
    from an exact join on (address, zip, deletion variant), so a crowded address costs work in
    proportion to its near-duplicate names only. Candidates are verified with ``levenshtein``.

    The joins are sort-merge joins: a name has hundreds of variants, which Spark's size estimates
    leave out, so it would broadcast them through the driver.
    """
    base = silver_kyc.select("customer_id", normalized_name().alias("name"),
                             normalize_text("address").alias("addr"), F.col("zip_code").alias("zip"))
    base = base.where(F.col("name").isNotNull() & F.col("addr").isNotNull() & F.col("zip").isNotNull()).distinct()
    sizes = base.groupBy("addr", "zip").agg(F.count(F.lit(1)).alias("names")).where("names > 1")
    shared = base.join(sizes.hint("merge"), ["addr", "zip"])

    def candidates(rows: DataFrame, keys: list[str]) -> DataFrame:
        a = rows.select(F.col("customer_id").alias("customer_a"), F.col("name").alias("name_a"), *keys)
        b = rows.select(F.col("customer_id").alias("customer_b"), F.col("name").alias("name_b"), *keys)
        return (a.join(b.hint("merge"), keys).where(F.col("customer_a") < F.col("customer_b"))
                .select("customer_a", "customer_b", "name_a", "name_b"))

    variants = F.transform(deletion_variants(F.col("name"), max_distance), lambda v: F.xxhash64(v))
    many = shared.where(F.col("names") > crowded).withColumn("variant", F.explode(variants))
    cand = candidates(shared.where(F.col("names") <= crowded), ["addr", "zip"]).unionByName(
        candidates(many, ["addr", "zip", "variant"]).distinct())
    dist = F.levenshtein("name_a", "name_b")
    scored = cand.withColumn("distance", dist).where(F.col("distance") <= max_distance)
    sim = 1 - F.col("distance") / F.greatest(F.length("name_a"), F.length("name_b"))
    best = scored.groupBy("customer_a", "customer_b").agg(F.min(F.struct("distance", sim.alias("similarity"))).alias("b"))
    return best.select("customer_a", "customer_b", F.col("b.distance").cast("int").alias("distance"),
                       F.col("b.similarity").alias("similarity"))


def resolve_entities(silver_kyc: DataFrame, pairs: DataFrame) -> DataFrame:
    """One entity per group of customers linked by fuzzy pairs, a shared email or a shared phone.

    Shared emails and phones become token vertices, so a token used by many customers
    adds one edge per customer instead of all pairs; customers' vertex ids sort before
    tokens, so a group's smallest vertex is its smallest customer id.
    """
    cust = silver_kyc.select(F.concat(F.lit("0:"), "customer_id").alias("vertex")).distinct()
    email = F.lower(F.trim("email"))
    e1 = silver_kyc.where(email.isNotNull()).select(F.concat(F.lit("0:"), "customer_id").alias("src"),
                                                    F.concat(F.lit("1:e:"), email).alias("dst"))
    e2 = silver_kyc.where(F.col("phone_hash").isNotNull()).select(F.concat(F.lit("0:"), "customer_id").alias("src"),
                                                                  F.concat(F.lit("1:p:"), "phone_hash").alias("dst"))
    e3 = pairs.select(F.concat(F.lit("0:"), "customer_a").alias("src"), F.concat(F.lit("0:"), "customer_b").alias("dst"))
    edges = e1.unionByName(e2).unionByName(e3).distinct()
    tokens = edges.where(F.col("dst").startswith("1:")).select(F.col("dst").alias("vertex")).distinct()
    vertices = cust.unionByName(tokens).withColumn("kind", F.lit("v"))
    comp = connected_components(vertices, edges).where(F.col("vertex").startswith("0:"))
    comp = comp.select(F.expr("substring(vertex, 3)").alias("customer_id"),
                       F.expr("substring(component, 3)").alias("entity_id"))
    size = comp.groupBy("entity_id").agg(F.count(F.lit(1)).alias("entity_size"))
    return comp.join(size, "entity_id").select("customer_id", "entity_id", "entity_size")


def synthetic_identity_signals(kyc: DataFrame) -> DataFrame:
    """National-id tokens used under more than one normalised name."""
    k = kyc.where(F.col("ssn_hash").isNotNull()).select("ssn_hash", "customer_id", normalized_name().alias("name"))
    per = k.groupBy("ssn_hash").agg(F.count_distinct("name").alias("names"),
                                    F.count_distinct("customer_id").alias("customers"),
                                    F.array_sort(F.collect_set("customer_id")).alias("customer_ids"))
    return per.where(F.col("names") > 1)


def mule_accounts(transfers: DataFrame, within_minutes: int = 60, low: float = 0.8, high: float = 1.0,
                  min_passes: int = 3) -> DataFrame:
    """Accounts that pass on incoming money within ``within_minutes`` at ``low``-``high`` times the amount.

    The interval self-join is bucketed: incoming transfers are keyed by (account, time
    bucket of the window length) and each outgoing transfer is sent to its own bucket and
    the one before, so a busy account is split across buckets instead of pairing all its
    transfers.
    """
    span = within_minutes * MICROS_PER_MINUTE
    t = (transfers.dropDuplicates(["transfer_id"])
         .where((F.col("status") == "completed") & F.col("amount").isNotNull())
         .select("transfer_id", "src_account", "dst_account", "amount", micros("event_time").alias("_t")))
    inc = t.select(F.col("dst_account").alias("account_id"), F.col("transfer_id").alias("in_id"),
                   F.col("amount").alias("in_amount"), F.col("_t").alias("in_t"),
                   F.floor(F.col("_t") / span).cast("long").alias("_b"))
    out = t.where(F.col("src_account") != F.col("dst_account")).select(
        F.col("src_account").alias("account_id"), F.col("transfer_id").alias("out_id"),
        F.col("amount").alias("out_amount"), F.col("_t").alias("out_t"),
        F.explode(F.array(F.floor(F.col("_t") / span).cast("long"),
                          F.floor(F.col("_t") / span).cast("long") - 1)).alias("_b"))
    pairs = inc.join(out, ["account_id", "_b"]).where(
        (F.col("out_t") > F.col("in_t")) & (F.col("out_t") <= F.col("in_t") + span)
        & (F.col("out_amount") >= low * F.col("in_amount")) & (F.col("out_amount") <= high * F.col("in_amount")))
    passes = pairs.groupBy("account_id").agg(F.count_distinct("in_id").alias("passes"))
    fwd = pairs.select("account_id", "out_id", "out_amount").distinct().groupBy("account_id").agg(
        F.sum("out_amount").alias("forwarded"))
    received = inc.groupBy("account_id").agg(F.sum("in_amount").alias("received"))
    return (passes.where(F.col("passes") >= min_passes).join(received, "account_id").join(fwd, "account_id")
            .select("account_id", "passes", "received", "forwarded"))


def coordinated_logins(logins: DataFrame, crowd_limit: int = 200, min_minutes: int = 3) -> DataFrame:
    """Account pairs who logged in within the same UTC minute on at least ``min_minutes`` minutes.

    Minutes with more than ``crowd_limit`` accounts are background traffic and ignored,
    which also bounds the pairs any one minute can produce.
    """
    per = (logins.dropDuplicates(["login_id"])
           .select("account_id", F.date_trunc("minute", "event_time").alias("minute")).distinct())
    busy = per.groupBy("minute").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") <= crowd_limit)
    ok = per.join(busy.select("minute"), "minute", "left_semi")
    a = ok.select("minute", F.col("account_id").alias("account_a"))
    b = ok.select("minute", F.col("account_id").alias("account_b"))
    pairs = a.join(b, "minute").where(F.col("account_a") < F.col("account_b"))
    return (pairs.groupBy("account_a", "account_b").agg(F.count(F.lit(1)).alias("shared_minutes"))
            .where(F.col("shared_minutes") >= min_minutes))
