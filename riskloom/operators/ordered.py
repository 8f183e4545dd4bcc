"""Order statistics without a single-task window: running totals over a value order and exact
quantiles.

A window ordered over a whole table runs in one task. Here rows are first aggregated
to one row per distinct value; values are cut into monotone ranges; the totals of each
range are summed over the (small) range table, and each range adds its running totals
within itself in parallel. The range table has one row per (group, range), bounded by
the bucket function, so the final join is a small-side join Spark sizes at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import monotone_bucket


def running_totals(df: DataFrame, by: list[str], value: str, measures: list[str], descending: bool = True,
                   bucket: F.Column | None = None, prefix: str = "cum_") -> DataFrame:
    """Adds ``cum_<m>``: the sum of ``m`` over rows of the same group whose value comes at or
    before this row's value in the given direction.

    ``df`` must hold one row per (by, value). ``bucket`` must be non-decreasing in the
    value; the default is an asinh-scaled integer.
    """
    b = bucket if bucket is not None else monotone_bucket(value)
    with_b = df.withColumn("_bucket", b)
    totals = with_b.groupBy(*by, "_bucket").agg(*[F.sum(m).alias(f"_bt_{m}") for m in measures])
    border = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    before = Window.partitionBy(*by).orderBy(border).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_bucket",
                            *[F.coalesce(F.sum(f"_bt_{m}").over(before), F.lit(0)).alias(f"_off_{m}") for m in measures])
    vorder = F.col(value).desc() if descending else F.col(value).asc()
    within = Window.partitionBy(*by, "_bucket").orderBy(vorder).rowsBetween(Window.unboundedPreceding, 0)
    local = with_b.select("*", *[F.sum(m).over(within).alias(f"_loc_{m}") for m in measures])
    joined = local.join(offsets, on=[*by, "_bucket"], how="inner")
    out = joined.select(*[F.col(c) for c in df.columns],
                        *[(F.col(f"_loc_{m}") + F.col(f"_off_{m}")).alias(f"{prefix}{m}") for m in measures])
    return out


def exact_quantiles(df: DataFrame, by: list[str], value: str, probs: list[float]) -> DataFrame:
    """Linearly interpolated quantiles (position p * (n - 1) between sorted values) of
    non-null ``value`` per group: one row per (group, p) with ``quantile``.

    Values are counted per distinct value, ranked with ``running_totals`` and each target
    position is found in the value range that covers it, so no group is sorted in one task.
    """
    vals = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_cnt"))
    ranked = running_totals(vals, by, value, ["_cnt"], descending=False)
    if by:
        ranked = ranked.join(vals.groupBy(*by).agg(F.sum("_cnt").alias("_n")), on=by, how="inner")
    else:
        # A whole-table total is a scalar subquery, not a join on a constant key.
        ranked = ranked.withColumn("_n", vals.select(F.sum("_cnt")).scalar())
    # Each probability needs the values at 0-based ranks floor(p(n-1)) and ceil(p(n-1)).
    targets = F.array(*[F.struct(F.lit(float(p)).alias("p"),
                                 (F.lit(float(p)) * (F.col("_n") - 1)).alias("pos")) for p in probs])
    start = F.col("cum__cnt") - F.col("_cnt")
    end = F.col("cum__cnt")
    hits = ranked.select(*by, value, F.explode(F.filter(targets, lambda t: (
        (F.floor(t["pos"]) >= start) & (F.floor(t["pos"]) < end)) | (
        (F.ceil(t["pos"]) >= start) & (F.ceil(t["pos"]) < end)))).alias("t"), start.alias("_start"), end.alias("_end"))
    lo_here = (F.floor(F.col("t.pos")) >= F.col("_start")) & (F.floor(F.col("t.pos")) < F.col("_end"))
    hi_here = (F.ceil(F.col("t.pos")) >= F.col("_start")) & (F.ceil(F.col("t.pos")) < F.col("_end"))
    agg = hits.groupBy(*by, F.col("t.p").alias("p"), F.col("t.pos").alias("pos")).agg(
        F.max(F.when(lo_here, F.col(value))).alias("_lo"), F.max(F.when(hi_here, F.col(value))).alias("_hi"))
    frac = F.col("pos") - F.floor(F.col("pos"))
    return agg.select(*by, "p", (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * frac).cast("double").alias("quantile"))
