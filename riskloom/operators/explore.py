"""Exploration reports over bronze transactions: label balance, time patterns, amounts and device reuse.

Every report is one aggregation plan; Spark combines partial aggregates map-side, so a
hot key (the busiest merchant or the shared kiosk) never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import mean_of_flag, safe_ratio


def label_distribution(bronze: DataFrame) -> DataFrame:
    """Overall balance: total, fraud, legitimate (total - fraud), unlabelled, fraud_pct,
    imbalance_ratio and a severity grade."""
    agg = bronze.agg(F.count(F.lit(1)).alias("total"),
                     F.count_if(F.col("is_fraud") == 1).alias("fraud"),
                     F.count_if(F.col("is_fraud").isNull()).alias("unlabelled"))
    pct = F.round(F.coalesce(safe_ratio(100 * F.col("fraud"), F.col("total")), F.lit(0.0)), 4)
    return (agg.withColumn("legitimate", F.col("total") - F.col("fraud"))
            .withColumn("fraud_pct", pct)
            .withColumn("imbalance_ratio", F.round(safe_ratio(F.col("legitimate"), F.col("fraud")), 2))
            .withColumn("severity", F.when(F.col("fraud_pct") < 0.1, "extreme")
                        .when(F.col("fraud_pct") < 1, "high").otherwise("moderate"))
            .select("total", "fraud", "legitimate", "unlabelled", "fraud_pct", "imbalance_ratio", "severity"))


def daily_fraud(bronze: DataFrame) -> DataFrame:
    """Per event_date: total_volume, fraud_count, fraud_rate, total_amount and fraud_amount."""
    fraud = F.col("is_fraud") == 1
    return (bronze.groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("total_volume"),
                 F.count_if(fraud).alias("fraud_count"),
                 mean_of_flag("is_fraud").alias("fraud_rate"),
                 F.sum("amount").alias("total_amount"),
                 F.coalesce(F.sum(F.when(fraud, F.col("amount"))), F.lit(0.0)).alias("fraud_amount")))


def weekday_fraud(bronze: DataFrame) -> DataFrame:
    """Volume and mean label per UTC weekday, 1 = Sunday."""
    return (bronze.groupBy(F.dayofweek("event_time").alias("weekday"))
            .agg(F.count(F.lit(1)).alias("volume"), mean_of_flag("is_fraud").alias("avg_fraud_rate")))


def hourly_fraud(bronze: DataFrame) -> DataFrame:
    """Volume and mean label per UTC hour of day."""
    return (bronze.groupBy(F.hour("event_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("volume"), mean_of_flag("is_fraud").alias("avg_fraud_rate")))


def amount_summary(bronze: DataFrame, exact: bool = False) -> DataFrame:
    """Min, max, mean, sample deviation and the median, p95 and p99 of non-null amounts.

    Percentiles are approximate (rank error 1e-4) unless ``exact``, in which case they
    are nearest-rank values taken from the data.
    """
    a = F.col("amount")
    if exact:
        pct = [F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY amount)") for p in (0.5, 0.95, 0.99)]
    else:
        pct = [F.percentile_approx(a, p, 10000) for p in (0.5, 0.95, 0.99)]
    return bronze.agg(F.min(a).alias("min_amount"), F.max(a).alias("max_amount"), F.avg(a).alias("mean_amount"),
                      F.stddev_samp(a).alias("std_amount"),
                      pct[0].cast("double").alias("median"), pct[1].cast("double").alias("p95"),
                      pct[2].cast("double").alias("p99"))


def amount_by_label(bronze: DataFrame) -> DataFrame:
    """Count, mean, approximate median and total amount for fraud and legitimate rows."""
    a = F.col("amount")
    return (bronze.where(F.col("is_fraud").isNotNull())
            .groupBy(F.when(F.col("is_fraud") == 1, "fraud").otherwise("legitimate").alias("label"))
            .agg(F.count(F.lit(1)).alias("count"), F.avg(a).alias("mean_amount"),
                 F.percentile_approx(a, 0.5, 10000).cast("double").alias("median_amount"),
                 F.sum(a).alias("total_amount")))


AMOUNT_EDGES = [100, 500, 1000, 5000]


def amount_band(amount: F.Column, edges: list[float] = AMOUNT_EDGES) -> tuple[F.Column, F.Column]:
    """(band name, band order) of an amount; an edge belongs to the upper band, nulls are 'unknown'."""
    names = [f"0-{edges[0]}"] + [f"{lo}-{hi}" for lo, hi in zip(edges, edges[1:])] + [f"{edges[-1]}+"]
    name = F.when(amount.isNull(), "unknown")
    order = F.when(amount.isNull(), len(names) + 1)
    for i, edge in enumerate(edges):
        name = name.when(amount < edge, names[i])
        order = order.when(amount < edge, i + 1)
    return name.otherwise(names[-1]), order.otherwise(len(names))


def amount_bands(bronze: DataFrame, edges: list[float] = AMOUNT_EDGES) -> DataFrame:
    """Row count and fraud rate per amount band."""
    name, order = amount_band(F.col("amount"), edges)
    return (bronze.groupBy(name.alias("band"), order.cast("int").alias("band_order"))
            .agg(F.count(F.lit(1)).alias("count"), mean_of_flag("is_fraud").alias("fraud_rate")))


def device_usage(bronze: DataFrame) -> DataFrame:
    """Per non-null device: distinct accounts, rows and mean label."""
    return (bronze.where(F.col("device_id").isNotNull()).groupBy("device_id")
            .agg(F.count_distinct("account_id").alias("account_count"),
                 F.count(F.lit(1)).alias("transaction_count"),
                 mean_of_flag("is_fraud").alias("fraud_rate")))


def shared_devices(bronze: DataFrame) -> DataFrame:
    """Devices used by more than one account."""
    return device_usage(bronze).where(F.col("account_count") > 1)


def device_reuse_summary(bronze: DataFrame) -> DataFrame:
    """Devices, shared devices, devices with 10 or more accounts and the shared percentage."""
    usage = device_usage(bronze)
    agg = usage.agg(F.count(F.lit(1)).alias("total_devices"),
                    F.count_if(F.col("account_count") > 1).alias("shared_devices"),
                    F.count_if(F.col("account_count") >= 10).alias("devices_10plus"))
    return agg.withColumn("shared_pct", F.round(F.coalesce(
        safe_ratio(100 * F.col("shared_devices"), F.col("total_devices")), F.lit(0.0)), 2))


def top_shared_devices(bronze: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` devices with the most accounts (ties by device_id), ranked 1..k.

    The limit is the feature; Spark plans it as a per-partition top-k followed by a merge.
    """
    top = device_usage(bronze).orderBy(F.col("account_count").desc(), F.col("device_id").asc()).limit(k)
    w = Window.orderBy(F.col("account_count").desc(), F.col("device_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "device_id", "account_count", "transaction_count")


def merchant_frequency(bronze: DataFrame) -> DataFrame:
    """Rows per non-null merchant and their share of all rows."""
    total = bronze.select(F.count(F.lit(1))).scalar()
    counts = bronze.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id").agg(F.count(F.lit(1)).alias("count"))
    return counts.select("merchant_id", "count", safe_ratio(F.col("count"), total).alias("share"))


def subnet_clusters(bronze: DataFrame) -> DataFrame:
    """Accounts, rows and fraud rate per /24 subnet of dotted IPv4 addresses."""
    ip = F.trim(F.col("ip_address"))
    ipv4 = ip.rlike(r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$")
    return (bronze.where(ipv4).groupBy(F.substring_index(ip, ".", 3).alias("subnet"))
            .agg(F.count_distinct("account_id").alias("accounts"), F.count(F.lit(1)).alias("txns"),
                 mean_of_flag("is_fraud").alias("fraud_rate")))
