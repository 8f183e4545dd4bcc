"""Model evaluation over tables of served scores: confusion counts, ranking metrics, business
cost, threshold choice, bootstrap intervals, A/B comparison and fairness.

Ranking metrics first collapse rows to one row per (group, distinct score), then use
``running_totals`` for the ordered sums, so no metric sorts a whole table in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import safe_ratio
from riskloom.operators.ordered import running_totals

# Business cost of a decision: a missed fraud, a false alarm and a reviewed true alarm.
COST_MISSED_FRAUD = 2500.0
COST_FALSE_ALARM = 15.0
COST_TRUE_ALARM = 8.0


def first_scores(score_log: DataFrame) -> DataFrame:
    """Non-error scorings with a score, one per transaction: earliest scored_at, then smallest score_id."""
    ok = score_log.where((F.col("is_error") == 0) & F.col("risk_score").isNotNull())
    w = Window.partitionBy("transaction_id").orderBy(F.col("scored_at").asc(), F.col("score_id").asc())
    return ok.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def first_scorings(score_log: DataFrame) -> DataFrame:
    """Non-error scorings (score may be null), one per transaction."""
    ok = score_log.where(F.col("is_error") == 0)
    w = Window.partitionBy("transaction_id").orderBy(F.col("scored_at").asc(), F.col("score_id").asc())
    return ok.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def labelled_scores(score_log: DataFrame, bronze: DataFrame, with_amount: bool = False) -> DataFrame:
    """First served score of each transaction with its bronze label as ``label``; null labels drop.

    Both sides are partitioned by transaction_id, so the join reuses their shuffles.
    """
    labels = bronze.select("transaction_id", F.col("is_fraud").alias("label"),
                           F.coalesce(F.col("amount"), F.lit(0.0)).alias("amount"))
    out = first_scores(score_log).join(labels, "transaction_id", "inner").where(F.col("label").isNotNull())
    return out if with_amount else out.drop("amount")


def _counts(flag: F.Column, label: str = "label") -> list[F.Column]:
    pos = F.col(label) == 1
    return [F.count_if(flag & pos).alias("tp"), F.count_if(flag & ~pos).alias("fp"),
            F.count_if(~flag & ~pos).alias("tn"), F.count_if(~flag & pos).alias("fn")]


def confusion_counts(labelled: DataFrame, threshold: float = 0.5, by: list[str] = ["model_version"]) -> DataFrame:
    """tp, fp, tn, fn, rows and accuracy per group; flagged when risk_score >= threshold."""
    flag = F.col("risk_score") >= threshold
    agg = labelled.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), *_counts(flag))
    return agg.withColumn("accuracy", safe_ratio(F.col("tp") + F.col("tn"), F.col("rows"))).select(
        *by, "rows", "tp", "fp", "tn", "fn", "accuracy")


def score_curve(labelled: DataFrame, by: list[str], score: str = "risk_score", label: str = "label",
                weight: F.Column | None = None) -> DataFrame:
    """One row per (group, distinct score), descending: pos, neg at the score and cum_pos,
    cum_neg flagged at score >= it, with group totals P and N."""
    w = weight if weight is not None else F.lit(1)
    per = labelled.groupBy(*by, score).agg(
        F.sum(F.when(F.col(label) == 1, w).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(w)).alias("neg"))
    cum = running_totals(per, by, score, ["pos", "neg"], descending=True,
                         bucket=F.floor(F.col(score) * 4096).cast("long"))
    if not by:
        # Whole-table totals are scalar subqueries, not a join on a constant key.
        t = per.select(F.struct(F.sum("pos").alias("P"), F.sum("neg").alias("N"))).scalar()
        return cum.withColumn("P", t["P"]).withColumn("N", t["N"])
    totals = per.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return cum.join(totals, by, "inner")


def roc_auc(labelled: DataFrame, by: list[str] = ["model_version"]) -> DataFrame:
    """positives, negatives and AUC (ties count half) per group; null when a class is absent."""
    curve = score_curve(labelled, by)
    # A positive at score s beats every negative below s and ties with those at s.
    term = F.col("pos") * ((F.col("N") - F.col("cum_neg")) + 0.5 * F.col("neg"))
    agg = curve.groupBy(*by).agg(F.first("P").alias("positives"), F.first("N").alias("negatives"),
                                 F.sum(term).alias("_wins"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives")))
    return agg.select(*by, F.col("positives").cast("long"), F.col("negatives").cast("long"), auc.alias("auc"))


def average_precision(labelled: DataFrame, by: list[str] = ["model_version"]) -> DataFrame:
    """positives and average precision per group: sum over distinct-score cuts of
    precision times the gain in recall; null without positives."""
    curve = score_curve(labelled, by)
    term = (F.col("pos") / F.col("P")) * (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg")))
    agg = curve.groupBy(*by).agg(F.first("P").alias("positives"), F.sum(F.when(F.col("P") > 0, term)).alias("ap"))
    return agg.select(*by, F.col("positives").cast("long"), F.when(F.col("positives") > 0, F.col("ap")).alias("ap"))


def recall_at_precision(labelled: DataFrame, floor: float = 0.95, by: list[str] = ["model_version"]) -> DataFrame:
    """Per group, the cut with the greatest recall among those with precision >= floor
    (ties: highest threshold); nulls when no cut qualifies."""
    curve = score_curve(labelled, by).withColumn(
        "precision", F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).withColumn(
        "recall", safe_ratio(F.col("cum_pos"), F.col("P")))
    ok = curve.where(F.col("precision") >= floor)
    best = ok.groupBy(*by).agg(F.max_by(F.struct("risk_score", "precision", "recall"),
                                        F.struct("recall", "risk_score")).alias("b"))
    groups = labelled.select(*by).distinct()
    return groups.join(best, by, "left").select(*by, F.col("b.risk_score").alias("threshold"),
                                                F.col("b.precision").alias("precision"),
                                                F.col("b.recall").alias("recall"))


def business_cost(labelled: DataFrame, threshold: float = 0.5, by: list[str] = ["model_version"]) -> DataFrame:
    """tp, fp, fn, cost and cost per row at a threshold."""
    flag = F.col("risk_score") >= threshold
    agg = labelled.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"), *_counts(flag))
    cost = COST_MISSED_FRAUD * F.col("fn") + COST_FALSE_ALARM * F.col("fp") + COST_TRUE_ALARM * F.col("tp")
    return agg.select(*by, "tp", "fp", "fn", cost.cast("double").alias("cost"),
                      safe_ratio(cost, F.col("_rows")).alias("cost_per_txn"))


def threshold_grid(n: int = 100, lo: float = 0.01, hi: float = 0.99) -> list[float]:
    """n evenly spaced thresholds from lo to hi inclusive."""
    return [round(lo + i * (hi - lo) / (n - 1), 12) for i in range(n)]


def best_threshold(labelled: DataFrame, thresholds: list[float] | None = None,
                   by: list[str] = ["model_version"]) -> DataFrame:
    """The cheapest threshold of the grid per group (lowest on ties), with cost, tp, fp and fn.

    Each row is counted into the grid cell of the highest threshold it reaches, then
    cells are summed downwards; the work after the first aggregation is bounded by
    groups times grid size.
    """
    ts = thresholds or threshold_grid()
    # Index of the highest threshold <= score (-1 when below all): an arithmetic guess on the
    # even grid, corrected by one step with exact comparisons against the grid values.
    n = len(ts)
    tarr = F.array(*[F.lit(t) for t in ts])
    s = F.col("risk_score")
    guess = F.least(F.lit(n - 1), F.greatest(F.lit(-1), F.floor((s - ts[0]) * (n - 1) / (ts[-1] - ts[0])).cast("int")))
    nxt = F.element_at(tarr, F.least(guess + 2, F.lit(n)))
    cur = F.element_at(tarr, F.greatest(guess + 1, F.lit(1)))
    idx = (F.when((guess < n - 1) & (s >= nxt), guess + 1)
           .when((guess >= 0) & (s < cur), guess - 1).otherwise(guess))
    cells = labelled.groupBy(*by, idx.alias("cell")).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") != 1).alias("neg"))
    totals = cells.groupBy(*by).agg(F.sum("pos").alias("P"))
    grid = cells.where(F.col("cell") >= 0).withColumn("i", F.explode(F.sequence(F.lit(0), F.col("cell"))))
    flagged = grid.groupBy(*by, "i").agg(F.sum("pos").alias("tp"), F.sum("neg").alias("fp"))
    all_i = totals.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(len(ts) - 1))))
    full = all_i.join(flagged, [*by, "i"], "left").fillna(0, ["tp", "fp"])
    full = full.withColumn("fn", F.col("P") - F.col("tp")).withColumn("threshold", F.element_at(tarr, F.col("i") + 1))
    full = full.withColumn("cost", (COST_MISSED_FRAUD * F.col("fn") + COST_FALSE_ALARM * F.col("fp")
                                    + COST_TRUE_ALARM * F.col("tp")).cast("double"))
    best = full.groupBy(*by).agg(F.min_by(F.struct("threshold", "cost", "tp", "fp", "fn"),
                                          F.struct("cost", "threshold")).alias("b"))
    return best.select(*by, "b.threshold", "b.cost", F.col("b.tp").cast("long").alias("tp"),
                       F.col("b.fp").cast("long").alias("fp"), F.col("b.fn").cast("long").alias("fn"))


def threshold_metrics(labelled: DataFrame, thresholds: list[float] | None = None) -> DataFrame:
    """Precision, recall, F1, specificity and false-positive rate at each threshold, from one
    pass that counts every threshold at once."""
    ts = thresholds or [round(0.1 * i, 1) for i in range(1, 10)]
    pos = F.col("label") == 1
    aggs = []
    for i, t in enumerate(ts):
        flag = F.col("risk_score") >= t
        aggs += [F.count_if(flag & pos).alias(f"tp{i}"), F.count_if(flag & ~pos).alias(f"fp{i}"),
                 F.count_if(~flag & ~pos).alias(f"tn{i}"), F.count_if(~flag & pos).alias(f"fn{i}")]
    wide = labelled.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(t).alias("threshold"), F.col(f"tp{i}").alias("tp"),
                                        F.col(f"fp{i}").alias("fp"), F.col(f"tn{i}").alias("tn"),
                                        F.col(f"fn{i}").alias("fn")) for i, t in enumerate(ts)]))
    long = wide.select(rows.alias("r")).select("r.*")
    p = safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return long.select("threshold", p.alias("precision"), r.alias("recall"),
                       safe_ratio(2 * p * r, p + r).alias("f1"),
                       safe_ratio(F.col("tn"), F.col("tn") + F.col("fp")).alias("specificity"),
                       safe_ratio(F.col("fp"), F.col("fp") + F.col("tn")).alias("fpr"))


def precision_at_k(labelled: DataFrame, ks: list[int] = [100, 1000, 10000]) -> DataFrame:
    """Hits, precision and recall among the k highest scores (ties by transaction_id).

    Only the top max(k) rows are ordered (a per-partition top-k merged once); the
    positives total comes from a separate aggregate.
    """
    kmax = max(ks)
    top = labelled.orderBy(F.col("risk_score").desc(), F.col("transaction_id").asc()).limit(kmax)
    w = Window.orderBy(F.col("risk_score").desc(), F.col("transaction_id").asc())
    ranked = top.select(F.row_number().over(w).alias("pos"), (F.col("label") == 1).cast("long").alias("hit"))
    agg = ranked.agg(F.count(F.lit(1)).alias("n"),
                     *[F.sum(F.when(F.col("pos") <= k, F.col("hit")).otherwise(0)).alias(f"h{k}") for k in ks])
    total_pos = labelled.select(F.count_if(F.col("label") == 1)).scalar()
    rows = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"h{k}").alias("hits"),
                                        F.least(F.lit(k), F.col("n")).alias("m")) for k in ks]))
    long = agg.select(rows.alias("r")).select("r.*")
    return long.select(F.col("k").cast("int"), F.col("hits").cast("long"),
                       safe_ratio(F.col("hits"), F.col("m")).alias("precision"),
                       safe_ratio(F.col("hits"), total_pos).alias("recall"))


def normal_cdf(z: F.Column) -> F.Column:
    """Standard normal CDF by the Abramowitz-Stegun erf approximation (error below 1.5e-7)."""
    x = F.abs(z) / math.sqrt(2.0)
    t = 1.0 / (1.0 + 0.3275911 * x)
    poly = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
    erf = 1.0 - poly * F.exp(-x * x)
    return F.when(z >= 0, 0.5 * (1.0 + erf)).otherwise(0.5 * (1.0 - erf))


def poisson1_weight(key: F.Column, seed: F.Column) -> F.Column:
    """A Poisson(1) draw from a hash of (key, seed), by inverting the cumulative distribution."""
    u = F.conv(F.substring(F.md5(F.concat_ws(":", seed.cast("string"), key.cast("string"))), 1, 8), 16, 10
               ).cast("double") / 4294967296.0
    cdf, p, k, expr = 0.0, math.exp(-1.0), 0, None
    cuts = []
    while cdf < 1 - 1e-12 and k < 20:
        cdf += p
        cuts.append(cdf)
        k += 1
        p /= k
    expr = F.lit(len(cuts))
    for i in reversed(range(len(cuts))):
        expr = F.when(u < cuts[i], F.lit(i)).otherwise(expr)
    return expr


def _resample_ap(seed: int):
    def fn(pdf):
        import numpy as np
        import pandas as pd
        b = int(pdf["b"].iloc[0])
        pdf = pdf.sort_values("s", ascending=False, kind="mergesort")
        rng = np.random.default_rng([seed, b])
        wp = rng.poisson(pdf["pos"].to_numpy(dtype="float64"))
        wn = rng.poisson(pdf["neg"].to_numpy(dtype="float64"))
        total = wp.sum()
        if total == 0:
            return pd.DataFrame({"b": [b], "ap": [None]})
        cp, cn = np.cumsum(wp), np.cumsum(wn)
        mask = wp > 0
        ap = float(np.sum(wp[mask] / total * cp[mask] / (cp[mask] + cn[mask])))
        return pd.DataFrame({"b": [b], "ap": [ap]})
    return fn


def bootstrap_average_precision(labelled: DataFrame, resamples: int = 1000, seed: int = 42) -> DataFrame:
    """Bootstrap of average precision with Poisson(1) row weights.

    Rows are first collapsed to one row per distinct score. Scores without positives
    only add to the false-positive count of lower cuts, so each run of them between two
    positive-bearing scores is merged into one row; the Poisson weight of a merged row
    is exactly the sum of its members' weights. Each resample then needs only
    about two rows per distinct positive score; one pandas group per resample draws
    the Poisson counts (seeded by resample id) and sums the curve in numpy.
    """
    per = labelled.groupBy("risk_score").agg(F.count_if(F.col("label") == 1).alias("pos"),
                                             F.count_if(F.col("label") != 1).alias("neg"))
    per = per.withColumn("has_pos", (F.col("pos") > 0).cast("long"))
    ranked = running_totals(per, [], "risk_score", ["has_pos"], descending=True,
                            bucket=F.floor(F.col("risk_score") * 4096).cast("long"))
    run = F.when(F.col("pos") > 0, F.lit(-1)).otherwise(F.col("cum_has_pos"))
    collapsed = ranked.groupBy(F.when(F.col("pos") > 0, F.col("risk_score")).alias("_k"), run.alias("_run")).agg(
        F.max("risk_score").alias("s"), F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    rep = collapsed.select("s", "pos", "neg", F.explode(F.sequence(F.lit(1), F.lit(resamples))).alias("b"))
    aps = rep.groupBy("b").applyInPandas(_resample_ap(seed), "b long, ap double").where(F.col("ap").isNotNull())
    point = average_precision(labelled, []).select("ap").scalar()
    stats = aps.agg(F.avg("ap").alias("mean"), F.stddev_pop("ap").alias("std"),
                    F.percentile("ap", 0.025).alias("ci_low"), F.percentile("ap", 0.975).alias("ci_high"))
    return stats.select(F.lit(resamples).cast("int").alias("resamples"), point.alias("point"),
                        "mean", "std", "ci_low", "ci_high")


def ab_test(labelled: DataFrame, control: str = "gbt-1.3", treatment: str = "gbt-1.4",
            threshold: float = 0.5, arm: str = "model_version") -> DataFrame:
    """Per arm: total, caught, false alarms and caught rate; lift of treatment over control and a
    two-sided p-value of the rate difference.

    The p-value is the normal limit of the bootstrap distribution of the difference of
    the two caught rates (unpooled standard error), computed from the arm counts.
    """
    flag = F.col("risk_score") >= threshold
    arms = labelled.groupBy(F.col(arm).alias("arm")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(flag & (F.col("label") == 1)).alias("caught"),
        F.count_if(flag & (F.col("label") == 0)).alias("false_alarms"))
    arms = arms.withColumn("caught_rate", safe_ratio(F.col("caught"), F.col("total")))
    # The arm table has one row per arm, so a window over all of it is a handful of rows.
    every = Window.partitionBy()
    r1 = F.max(F.when(F.col("arm") == treatment, F.col("caught_rate"))).over(every)
    n1 = F.max(F.when(F.col("arm") == treatment, F.col("total"))).over(every)
    r0 = F.max(F.when(F.col("arm") == control, F.col("caught_rate"))).over(every)
    n0 = F.max(F.when(F.col("arm") == control, F.col("total"))).over(every)
    se = F.sqrt(r1 * (1 - r1) / n1 + r0 * (1 - r0) / n0)
    diff = r1 - r0
    p = F.when(se > 0, 2 * (1 - normal_cdf(F.abs(diff) / se))).when(diff == 0, F.lit(1.0)).otherwise(F.lit(0.0))
    return arms.select("arm", "total", "caught", "false_alarms", "caught_rate",
                       safe_ratio(r1, r0).alias("lift"), p.alias("p_value"))


def age_years(dob: F.Column, on: F.Column) -> F.Column:
    """Whole years between a birth date and a date."""
    before_birthday = (F.month(on) < F.month(dob)) | ((F.month(on) == F.month(dob)) & (F.dayofmonth(on) < F.dayofmonth(dob)))
    return F.year(on) - F.year(dob) - F.when(before_birthday, 1).otherwise(0)


def age_band(dob: F.Column, on: F.Column) -> F.Column:
    """'<30', '30-49', '50+' or 'unknown' for a missing birth date."""
    age = age_years(dob, on)
    return (F.when(dob.isNull() | on.isNull(), "unknown").when(age < 30, "<30")
            .when(age < 50, "30-49").otherwise("50+"))


def fairness_audit(banded: DataFrame, base: str = "30-49", threshold: float = 0.5) -> DataFrame:
    """Per band: rows, favourable rate (score below threshold), TPR, impact ratio against the base
    band with its 0.8-1.25 pass, and TPR gap with its 0.1 pass."""
    fav = F.col("risk_score") < threshold
    pos = F.col("label") == 1
    per = banded.groupBy("band").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(fav.cast("double")).alias("favourable_rate"),
        safe_ratio(F.count_if(pos & ~fav), F.count_if(pos)).alias("tpr"))
    # One row per band: a window over the whole band table is a handful of rows.
    every = Window.partitionBy()
    joined = (per.withColumn("_bf", F.max(F.when(F.col("band") == base, F.col("favourable_rate"))).over(every))
              .withColumn("_bt", F.max(F.when(F.col("band") == base, F.col("tpr"))).over(every)))
    ratio = safe_ratio(F.col("favourable_rate"), F.col("_bf"))
    gap = F.abs(F.col("tpr") - F.col("_bt"))
    return joined.select("band", "rows", "favourable_rate", "tpr", ratio.alias("impact_ratio"),
                         ((ratio >= 0.8) & (ratio <= 1.25)).alias("impact_pass"), gap.alias("tpr_gap"),
                         (gap < 0.1).alias("tpr_pass"))


def fairness_weights(banded: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Reweighing: weight = P(band) P(label) / P(band, label), one row per (band, label)."""
    cells = banded.groupBy("band", F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    w_band = Window.partitionBy("band")
    w_label = Window.partitionBy("label")
    w_all = Window.partitionBy()
    # The cell table has bands x labels rows, so these windows are over a handful of rows.
    band_n = F.sum("rows").over(w_band)
    label_n = F.sum("rows").over(w_label)
    total = F.sum("rows").over(w_all)
    weight = (band_n.cast("double") * label_n) / (total.cast("double") * F.col("rows"))
    return cells.select("band", F.col("label").cast("int"), "rows", weight.alias("weight"))


def group_thresholds(banded: DataFrame, target_recall: float = 0.6) -> DataFrame:
    """Per band, the largest positive-score threshold whose recall within the band reaches the target."""
    curve = score_curve(banded, ["band"])
    cand = curve.where((F.col("pos") > 0) & (F.col("P") > 0)).withColumn(
        "recall", F.col("cum_pos") / F.col("P")).withColumn(
        "precision", F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg")))
    best = cand.where(F.col("recall") >= target_recall).groupBy("band").agg(
        F.max_by(F.struct("risk_score", "recall", "precision"), F.col("risk_score")).alias("b"))
    pos = banded.groupBy("band").agg(F.count_if(F.col("label") == 1).alias("positives"))
    return pos.join(best, "band", "left").select(
        "band", "positives", F.when(F.col("positives") > 0, F.col("b.risk_score")).alias("threshold"),
        F.when(F.col("positives") > 0, F.col("b.recall")).alias("recall"),
        F.when(F.col("positives") > 0, F.col("b.precision")).alias("precision"))


def business_impact(labelled: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per calendar month of scoring: fraud loss before and after the model, review cost,
    net benefit, return on review cost and friction (false alarms among legitimate rows)."""
    flag = F.col("risk_score") >= threshold
    pos = F.col("label") == 1
    m = labelled.groupBy(F.to_date(F.date_trunc("month", "scored_at")).alias("month")).agg(
        F.sum(F.when(pos, F.col("amount")).otherwise(0.0)).alias("loss_before"),
        F.sum(F.when(pos & ~flag, F.col("amount")).otherwise(0.0)).alias("loss_after"),
        (COST_FALSE_ALARM * F.count_if(flag & ~pos) + COST_TRUE_ALARM * F.count_if(flag & pos)).cast("double")
        .alias("review_cost"),
        safe_ratio(F.count_if(flag & ~pos), F.count_if(~pos)).alias("friction_rate"))
    net = F.col("loss_before") - F.col("loss_after") - F.col("review_cost")
    return m.select("month", "loss_before", "loss_after", "review_cost", net.alias("net_benefit"),
                    safe_ratio(net, F.col("review_cost")).alias("roi"), "friction_rate")


def focal_weights(labelled: DataFrame, gamma: float = 2.0) -> DataFrame:
    """weight = (1 - p_true) ^ gamma, where p_true is the served probability of the true class."""
    p_true = F.when(F.col("label") == 1, F.col("risk_score")).otherwise(1 - F.col("risk_score"))
    return labelled.select("transaction_id", F.col("label").cast("int"), F.pow(1 - p_true, gamma).alias("weight"))


def missed_fraud_segments(labelled: DataFrame, attributes: list[str], threshold: float = 0.5) -> DataFrame:
    """Missed fraud and its losses for every combination of values of every non-empty subset of ``attributes``.

    ``labelled`` has label, risk_score, amount and the attributes. ``attributes`` in the result names the subset, and columns outside it
    are null; a null value within it is a value of its own. Segments without missed fraud are left out. Rows are summed by all
    attributes first, so only these sums are multiplied by the number of subsets.
    """
    fraud = F.col("label") == 1
    missed = fraud & (F.col("risk_score") < threshold)
    finest = labelled.groupBy(*attributes).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(fraud).alias("frauds"), F.count_if(missed).alias("missed"),
        F.sum(F.when(missed, F.col("amount")).otherwise(0.0)).alias("missed_amount"))
    sums = finest.cube(*attributes).agg(F.grouping_id().alias("_outside"), *[
        F.sum(c).alias(c) for c in ("rows", "frauds", "missed", "missed_amount")])
    bits = [F.when(F.col("_outside").bitwiseAND(1 << k) == 0, name) for k, name in enumerate(reversed(attributes))]
    return sums.where((F.col("_outside") < (1 << len(attributes)) - 1) & (F.col("missed") > 0)).select(
        F.concat_ws(",", *reversed(bits)).alias("attributes"), *attributes, "rows", "frauds", "missed", "missed_amount",
        safe_ratio(F.col("missed"), F.col("frauds")).alias("miss_rate"))
