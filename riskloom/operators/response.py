"""After a fraud: where the money went, what to freeze and block, and what the service knew when it decided."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import normalize_phone, trim_upper, utc_date
from riskloom.operators.graph import account_device_pairs, account_vertex, connected_components, device_vertex, hub_devices
from riskloom.operators.identity import kyc_as_of_transaction
from riskloom.operators.scoring import decision_tier
from riskloom.session import checkpoint_dir


def fraud_sources(bronze: DataFrame, confirmations: DataFrame) -> DataFrame:
    """Accounts with confirmed fraud, tainted from the earliest such transaction on: account_id, tainted_from."""
    confirmed = confirmations.where("label = 1").select("transaction_id")
    return bronze.join(confirmed, "transaction_id", "left_semi").groupBy("account_id").agg(F.min("event_time").alias("tainted_from"))


def trace_stolen_funds(transfers: DataFrame, sources: DataFrame) -> DataFrame:
    """Accounts and outside parties that money from ``sources`` may have reached, with what they received, by currency.

    A transfer is tainted when it leaves an account later than the account became tainted, and taints its receiver from then
    on. Each step follows the transfers of those accounts only whose time has just become earlier, until there are none,
    so chains of any length and circles end by themselves.
    """
    checkpoint_dir(transfers.sparkSession)
    moves = (transfers.dropDuplicates(["transfer_id"]).where("status = 'completed' and src_account <> dst_account")
             .select("src_account", "dst_account", "event_time", trim_upper("currency").alias("currency"), "amount").checkpoint())
    reached = newly = sources.select("account_id", "tainted_from").checkpoint()

    def tainted(accounts: DataFrame) -> DataFrame:
        return moves.join(accounts, F.col("src_account") == F.col("account_id")).where("event_time > tainted_from").drop(*accounts.columns)

    while not newly.isEmpty():
        arrived = tainted(newly).groupBy(F.col("dst_account").alias("account_id")).agg(F.min("event_time").alias("_at"))
        newly = arrived.join(reached, "account_id", "left").where("tainted_from is null or _at < tainted_from").select(
            "account_id", F.col("_at").alias("tainted_from")).checkpoint()
        reached = reached.join(newly, "account_id", "left_anti").unionByName(newly).checkpoint()
    received = tainted(reached).groupBy(F.col("dst_account").alias("account_id"), "currency").agg(
        F.count(F.lit(1)).alias("transfers"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"))
    marked = reached.join(sources.select("account_id", F.lit(True).alias("_source")), "account_id", "left")
    return received.join(marked, "account_id").select(
        "account_id", "currency", "tainted_from", F.coalesce("_source", F.lit(False)).alias("is_source"), "transfers", "amount")


def frozen_accounts(bronze: DataFrame, confirmations: DataFrame, as_of: str, hub_limit: int = 50) -> DataFrame:
    """(account_id, ring) of the rings in which two accounts or more had fraud confirmed before ``as_of``.

    A ring is joined by devices of at most ``hub_limit`` accounts and named after its smallest account.
    """
    pairs = account_device_pairs(bronze).join(hub_devices(bronze, hub_limit), "device_id", "left_anti")
    accounts = pairs.select(account_vertex().alias("vertex")).distinct()
    rings = connected_components(accounts, pairs.select(account_vertex().alias("src"), device_vertex().alias("dst"))).select(
        F.expr("substring(vertex, 6)").alias("account_id"), F.expr("substring(component, 6)").alias("ring"))
    confirmed = confirmations.where((F.col("label") == 1) & (F.col("confirmed_at") < F.lit(as_of).cast("timestamp")))
    hit = bronze.join(confirmed, "transaction_id", "left_semi").select("account_id").distinct()
    frozen = rings.join(hit, "account_id").groupBy("ring").count().where("count >= 2")
    return rings.join(frozen, "ring", "left_semi").select("account_id", "ring")


def contain_fraud_rings(bronze: DataFrame, frozen: DataFrame, silver_kyc: DataFrame, blocklist: DataFrame, as_of: str) -> DataFrame:
    """What to freeze and block: the ``frozen`` accounts, and the devices, IP addresses and phones that only they use.

    ``listed`` tells whether ``blocklist`` has the value as an active entry at ``as_of``.
    """
    def normal(kind: str, c: str) -> F.Column:
        return {"device": F.lower(F.trim(c)), "ip": F.trim(c), "phone": normalize_phone(c)}[kind]

    used = [rows.select(F.lit(kind).alias("kind"), normal(kind, c).alias("value"), "account_id")
            for kind, rows, c in (("device", bronze, "device_id"), ("ip", bronze, "ip_address"), ("phone", silver_kyc, "phone_hash"))]
    uses = used[0].unionByName(used[1]).unionByName(used[2]).where("value <> ''").distinct()
    own = uses.join(frozen, "account_id", "left").groupBy("kind", "value").agg(
        F.min("ring").alias("ring"), F.count("ring").alias("accounts"), F.count(F.lit(1)).alias("_all")).where("accounts = _all").drop("_all")
    accounts = frozen.select(F.lit("account").alias("kind"), F.col("account_id").alias("value"), "ring", F.lit(1).cast("long").alias("accounts"))
    now = F.lit(as_of).cast("timestamp")
    active = blocklist.where((F.col("listed_at") <= now) & (F.col("expires_at").isNull() | (F.col("expires_at") > now)))
    value = F.when(F.col("kind") == "device", normal("device", "value")).when(F.col("kind") == "phone", normal("phone", "value")).otherwise(F.trim("value"))
    listed = active.select("kind", value.alias("value")).distinct().withColumn("_listed", F.lit(True))
    return accounts.unionByName(own).join(listed, ["kind", "value"], "left").select(
        "kind", "value", "ring", "accounts", F.coalesce("_listed", F.lit(False)).alias("listed"))


def decision_audit_trail(log: DataFrame, bronze: DataFrame, kyc: DataFrame, cases: DataFrame, confirmations: DataFrame) -> DataFrame:
    """Every row of the score log with its tier, the identity record valid on its day, its review and its latest fraud confirmation.

    Identity records are looked up once for each account and day. No row is lost or repeated.
    """
    day = utc_date("scored_at")
    days = log.select("account_id", day.cast("string").alias("transaction_id"), day.cast("timestamp").alias("event_time")).distinct()
    known = kyc_as_of_transaction(days, kyc).select(
        "account_id", F.col("transaction_id").cast("date").alias("_day"), "kyc_date", F.col("risk_score").alias("kyc_risk"))
    closed = F.col("closed_at").isNotNull() & F.col("decision").isNotNull()
    reviews = cases.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("cases"), F.max(F.when(
        closed, F.struct("closed_at", "case_id", "decision"))).getField("decision").alias("decision"))
    labels = confirmations.groupBy("transaction_id").agg(F.max(F.struct("confirmed_at", "label_id", "label", "source")).alias("_l")).select(
        "transaction_id", F.col("_l.label").alias("label"), F.col("_l.source").alias("label_source"))
    served = log.select("score_id", "transaction_id", "account_id", "scored_at", "model_version", "risk_score",
                        decision_tier(F.col("risk_score")).alias("tier"), day.alias("_day"))
    return (served.join(bronze.select("transaction_id", "amount"), "transaction_id", "left").join(known, ["account_id", "_day"], "left")
            .join(reviews, "transaction_id", "left").join(labels, "transaction_id", "left")
            .select("score_id", "transaction_id", "account_id", "scored_at", "model_version", "risk_score", "tier", "amount", "kyc_date",
                    "kyc_risk", F.coalesce("cases", F.lit(0)).cast("long").alias("cases"), "decision", "label", "label_source"))
