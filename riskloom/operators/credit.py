"""Profiles of the credit-default table: value counts, cross-tabulations, group means with
intervals, histograms, kernel density, correlations and standardisation."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import safe_ratio

LABEL = "is_default"


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, count, share of the column's non-null rows) for each listed column."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("int").alias("value"))
                                         for c in columns])).alias("r")).select("r.*")
    counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    # The count table has one row per distinct code, so the per-column window is small.
    share = F.col("count") / F.sum("count").over(Window.partitionBy("column_name"))
    return counts.select("column_name", "value", "count", share.alias("share"))


def label_crosstab(df: DataFrame, attributes: list[str], label: str = LABEL) -> DataFrame:
    """(attribute, value, label, count) for each attribute, combinations without rows absent."""
    long = df.select(F.col(label).cast("int").alias(label), F.explode(F.array(
        *[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("int").alias("value")) for a in attributes])).alias("r"))
    return long.groupBy("r.attribute", "r.value", label).agg(F.count(F.lit(1)).alias("count")).select(
        "attribute", "value", label, "count")


def group_mean(df: DataFrame, by: str, value: str, z: float = 1.96) -> DataFrame:
    """Per group: n, mean and a normal-theory interval mean -/+ z * s / sqrt(n) (null below 2 rows)."""
    agg = df.groupBy(by).agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean_limit"),
                             F.stddev_samp(value).alias("_s"))
    half = z * F.col("_s") / F.sqrt(F.col("n"))
    ok = F.col("n") >= 2
    return agg.select(by, "n", "mean_limit", F.when(ok, F.col("mean_limit") - half).alias("ci_low"),
                      F.when(ok, F.col("mean_limit") + half).alias("ci_high"))


def histogram(df: DataFrame, column: str, bins: int = 100) -> DataFrame:
    """Equal-width bins over [min, max]; bin i covers [lo, hi), the last bin also holds the maximum;
    empty bins are listed. A constant column gives one bin of width 0 with null density."""
    v = F.col(column)
    lo = df.select(F.min(v)).scalar()
    hi = df.select(F.max(v)).scalar()
    n = df.select(F.count(v)).scalar()
    width = (hi - lo) / bins
    nbins = F.when(width > 0, F.lit(bins)).otherwise(F.lit(1))
    b = F.when(width > 0, F.least(F.lit(bins), F.floor((v - lo) / width).cast("int") + 1)).otherwise(F.lit(1))
    counts = df.where(v.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = df.sparkSession.range(1).select(F.explode(F.sequence(F.lit(1), nbins)).alias("bin"))
    out = grid.join(counts, "bin", "left").withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("long"))
    return out.select(F.col("bin").cast("int"), (lo + (F.col("bin") - 1) * width).alias("lo"),
                      (lo + F.col("bin") * width).alias("hi"), "count",
                      F.when(width > 0, F.col("count") / (n * width)).alias("density"))


def density_curve(df: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on a regular grid from min - 3h to max + 3h, with Silverman-style
    bandwidth h = s * n^(-1/5).

    Rows are first counted per distinct value, so the grid is evaluated against distinct
    values (weighted), not against every row.
    """
    v = F.col(column)
    stats = df.agg(F.min(v).alias("mn"), F.max(v).alias("mx"), F.stddev_samp(v).alias("s"), F.count(v).alias("n"))
    h = stats.select(F.col("s") * F.pow(F.col("n"), -0.2)).scalar()
    lo = stats.select(F.col("mn") - 3 * F.col("s") * F.pow(F.col("n"), -0.2)).scalar()
    hi = stats.select(F.col("mx") + 3 * F.col("s") * F.pow(F.col("n"), -0.2)).scalar()
    n = stats.select("n").scalar()
    step = (hi - lo) / (points - 1)
    values = df.where(v.isNotNull()).groupBy(v.alias("v")).agg(F.count(F.lit(1)).alias("c"))
    grid = values.select("v", "c", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    x = lo + (F.col("point") - 1) * step
    # A constant column has no bandwidth and so a null density.
    kern = F.try_divide(F.col("c") * F.exp(-F.pow(F.try_divide(x - F.col("v"), h), 2) / 2), h * math.sqrt(2 * math.pi))
    return grid.groupBy("point").agg(F.sum(kern).alias("_k")).select(
        F.col("point").cast("int"), (lo + (F.col("point") - 1) * step).alias("x"), (F.col("_k") / n).alias("density"))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns (diagonal included); null for a
    constant column or fewer than two rows.

    Rows with a null in any listed column are left out (the table promises none). The
    matrix is computed by MLlib's distributed covariance (one tree aggregation of a
    dense vector per row); only the k x k result reaches the driver.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    complete = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).dropna()
    vec = VectorAssembler(inputCols=columns, outputCol="_v").transform(complete).select("_v")
    stats = complete.agg(F.count(F.lit(1)).alias("_n"), *[(F.min(c) < F.max(c)).alias(c) for c in columns]).first()
    rows = []
    if stats["_n"] >= 2:
        m = Correlation.corr(vec, "_v", "pearson").head()[0].toArray()
        for i, a in enumerate(columns):
            for j, b in enumerate(columns):
                v = float(m[i][j])
                rows.append((a, b, v if stats[a] and stats[b] else None))
    else:
        rows = [(a, b, None) for a in columns for b in columns]
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, corr double")


def label_correlation(df: DataFrame, features: list[str], label: str = LABEL) -> DataFrame:
    """Correlation of each feature with the label, ranked by absolute value (ties by name, nulls last)."""
    aggs = []
    for i, c in enumerate(features):
        both = F.col(c).isNotNull() & F.col(label).isNotNull()
        x, y = F.when(both, F.col(c).cast("double")), F.when(both, F.col(label).cast("double"))
        aggs.append(F.when(F.count(x) >= 2, safe_ratio(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)))
                    .alias(f"r{i}"))
    wide = df.agg(*aggs)
    long = wide.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"r{i}").alias("corr"))
                                           for i, c in enumerate(features)])).alias("r")).select("r.*")
    # One row per feature: ranking them in one window is cheap.
    w = Window.orderBy(F.abs("corr").desc_nulls_last(), F.col("column_name").asc())
    return long.select("column_name", "corr", F.row_number().over(w).cast("int").alias("rank"))


def fit_standardizer(train: DataFrame, columns: list[str]) -> DataFrame:
    """One row of per-column mean and population deviation of the training rows."""
    return train.agg(*[F.avg(c).alias(f"_m_{c}") for c in columns], *[F.stddev_pop(c).alias(f"_s_{c}") for c in columns])


def apply_standardizer(df: DataFrame, stats: DataFrame, columns: list[str], prefix: str = "z_",
                       keep: list[str] | None = None) -> DataFrame:
    """z = (value - mean) / deviation, 0 for a constant column. The one-row statistics table
    (two numbers per column) is read once and applied as constants."""
    s = stats.first().asDict()
    z = []
    for c in columns:
        mean, dev = s[f"_m_{c}"], s[f"_s_{c}"]
        if dev is None or mean is None or not dev > 0:
            z.append(F.lit(0.0).alias(f"{prefix}{c}"))
        else:
            z.append(((F.col(c) - F.lit(mean)) / F.lit(dev)).alias(f"{prefix}{c}"))
    return df.select(*(keep or []), *z)
