"""Model jobs: the credit-default study and its classifiers, the transaction feature table,
fraud classifiers, anomaly scores, batch scoring and explanations."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import unit_hash, utc_date
from riskloom.operators import credit as cr
from riskloom.operators import features as fe
from riskloom.operators import fold_models as fm
from riskloom.operators import graph as gr
from riskloom.operators import models as md
from riskloom.operators import quality as qa
from riskloom.operators.cleaning import random_split, time_split
from riskloom.operators.evaluation import average_precision
from riskloom.operators.identity import kyc_as_of_transaction
from riskloom.operators.scoring import decision_tier
from riskloom.plans.common import load_bronze
from riskloom.plans.credit import CREDIT_COLUMNS, STUDY_FEATURES, credit
from riskloom.session import work_dir
from riskloom.sources import writers as wr
from riskloom.sources.readers import read_kyc, read_table

LABEL = "is_default"


def credit_frame(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, list[str]]:
    """(train, test, scaled feature names): split by a seeded hash of id, features scaled by the
    mean and population deviation of the training rows only."""
    split = random_split(credit(spark, data_dir), "id", 0.2, 42)
    train = split.where(F.col("side") == "train")
    stats = cr.fit_standardizer(train, STUDY_FEATURES)
    scaled = cr.apply_standardizer(split, stats, STUDY_FEATURES, keep=["id", LABEL, "side"])
    names = [f"z_{c}" for c in STUDY_FEATURES]
    return scaled.where(F.col("side") == "train"), scaled.where(F.col("side") == "test"), names


def credit_default_study(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         split_sizes: list[int] = md.TREE_SPLIT_SIZES, depths: list[int] = md.TREE_DEPTHS) -> DataFrame:
    """Profile the credit table, scale, split 80/20, fit a tree, a tuned tree and a 100-tree forest,
    save and reload them, and compare hold-out confusion counts and accuracy."""
    out = out_dir or work_dir(spark, "credit-study")
    raw = credit(spark, data_dir)
    wr.write_report(qa.describe_numeric(raw), f"{out}/profile")
    wr.write_report(cr.label_correlation(raw, [c for c in CREDIT_COLUMNS if c not in ("id", LABEL)]),
                    f"{out}/correlations")
    train, test, names = credit_frame(spark, data_dir)
    train = train.cache()
    tree = md.save_and_reload(md.tree_pipeline(names, LABEL).fit(train), f"{out}/decision_tree")
    tuned_model, grid = md.grid_search_tree(train, names, LABEL, split_sizes=split_sizes, depths=depths)
    wr.write_report(grid, f"{out}/grid")
    tuned = md.save_and_reload(tuned_model, f"{out}/tuned_tree")
    forest = md.fit_forest_in_parts(train, names, LABEL, f"{out}/random_forest")
    rows = [md.confusion_row(pred, name) for name, pred in [
        ("decision_tree", tree.transform(test)), ("tuned_tree", tuned.transform(test)),
        ("random_forest", md.score_forest_in_parts(test, forest, work_dir(spark, "forest-votes")))]]
    result = rows[0].unionByName(rows[1]).unionByName(rows[2])
    return result.select("model", F.col("test_rows").cast("long"), F.col("tp").cast("long"),
                         F.col("fp").cast("long"), F.col("tn").cast("long"), F.col("fn").cast("long"), "accuracy")


def credit_default_study_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out comparison of a decision tree, a tuned tree and a random forest on the credit table."""
    return credit_default_study(spark, data_dir)


def train_decision_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """An unpruned Gini tree on the credit table and its test predictions."""
    train, test, names = credit_frame(spark, data_dir)
    model = md.tree_pipeline(names, LABEL).fit(train)
    return model.transform(test).select("id", F.col(LABEL).cast("int"), F.col("prediction").cast("int"))


def train_random_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded 100-tree forest on the credit table, with test predictions and default probability."""
    train, test, names = credit_frame(spark, data_dir)
    out = work_dir(spark, "random-forest")
    parts = md.fit_forest_in_parts(train.cache(), names, LABEL, f"{out}/model")
    return md.score_forest_in_parts(test, parts, f"{out}/votes").select(
        "id", F.col(LABEL).cast("int"), F.col("prediction").cast("int"), "probability")


def grid_search_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated accuracy of every (split size, depth) of the 25 x 10 grid; the chosen row is refit."""
    train, _, names = credit_frame(spark, data_dir)
    return md.grid_search_tree(train.cache(), names, LABEL)[1]


# Transaction features used by the fraud models. All but the two degrees, which come from the whole
# table, are computed from earlier rows only.
FRAUD_FEATURES = ["amount", "hour", "count_7d", "sum_7d", "mean_7d", "std_7d", "count_30d", "sum_30d", "mean_30d",
                  "std_30d", "count_90d", "sum_90d", "mean_90d", "std_90d", "secs_since_last", "count_1h",
                  "count_24h", "amount_ratio", "other_accounts_7d", "account_age_days", "account_degree",
                  "device_degree"]


def history_table(bronze: DataFrame, kyc: DataFrame, devices: DataFrame | None = None) -> DataFrame:
    """One row per transaction with window and identity features, the label and its split.

    Features of devices, also those in ``devices`` (by device_id), are joined while rows are still narrow. Everything known
    about an account is then added in one pass over its rows, which stay where they are from then on.
    """
    base = time_split(bronze).select("transaction_id", "account_id", "device_id", "event_time", "event_date", "amount",
                                     F.hour("event_time").alias("hour"), "is_fraud", "split")
    rows = base.join(fe.device_reuse_feature(bronze), "transaction_id", "left")
    if devices is not None:
        rows = rows.join(devices, "device_id", "left")
    own = [c for c in rows.columns if c not in ("transaction_id", "account_id")]
    aged = kyc_as_of_transaction(rows, kyc, own).drop("kyc_date", "risk_score", "country")
    rolling = fe.rolling_amounts(aged, keep=aged.columns[1:])
    found = fe.velocity_features(rolling, keep=rolling.columns[1:]).drop("spike")
    last = ["other_accounts_7d", "account_age_days", *[c for c in own if c not in base.columns and c != "other_accounts_7d"]]
    return found.select(*base.columns, *[c for c in found.columns if c not in base.columns + last], *last)


def feature_table(bronze: DataFrame, kyc: DataFrame) -> DataFrame:
    """``history_table`` with graph features, stamped with ``computed_at``."""
    vertices, edges = gr.device_graph(bronze)
    deg = gr.degrees(vertices, edges)
    acct_deg = deg.where(F.col("kind") == "account").select(F.expr("substring(vertex, 6)").alias("account_id"),
                                                           F.col("degree").alias("account_degree"))
    dev_deg = deg.where(F.col("kind") == "device").select(F.expr("substring(vertex, 5)").alias("device_id"),
                                                         F.col("degree").alias("device_degree"))
    table = (history_table(bronze, kyc, dev_deg).join(acct_deg, "account_id", "left")
             .withColumn("device_degree", F.coalesce(F.col("device_degree"), F.lit(0)))
             .withColumn("account_degree", F.coalesce(F.col("account_degree"), F.lit(0))))
    first, last = ["device_id", "account_id"], ["account_degree", "device_degree"]
    return table.select(*first, *[c for c in table.columns if c not in first + last], *last, F.current_timestamp().alias("computed_at"))


def build_feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared training and scoring feature table of bronze transactions."""
    return feature_table(load_bronze(spark, data_dir), read_kyc(spark, data_dir))


def stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table of bronze transactions, computed once and stored in a new work folder.

    Class counts, scaling statistics, model fits and scoring each read it again. They read only the columns that they need.
    """
    path = work_dir(spark, "features")
    feature_table(load_bronze(spark, data_dir), read_kyc(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def model_inputs(table: DataFrame, labelled_only: bool = True) -> DataFrame:
    """Null features become 0 with an indicator column, and each row gets its class weight.

    Unlabelled rows, which can be scored and explained but not learned from, come along unless ``labelled_only``.

    Models read the result many times, so ``table`` should be a stored one.
    """
    out = table
    for c in FRAUD_FEATURES:
        out = out.withColumn(f"{c}_missing", F.col(c).isNull().cast("double")).withColumn(
            c, F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
    labelled = out.where(F.col("is_fraud").isNotNull())
    train = labelled.where(F.col("split") == "train")
    # Counted once here: as subqueries, they would be counted again by every pass over the result.
    n_pos, n_neg = train.select(F.count_if(F.col("is_fraud") == 1), F.count_if(F.col("is_fraud") == 0)).first()
    weight = F.when(F.col("is_fraud") == 1, n_neg / n_pos if n_pos else 1.0).otherwise(1.0)
    return (labelled if labelled_only else out).withColumn("weight", weight).withColumn(
        "label", F.col("is_fraud").cast("double")).withColumn("is_validation", F.col("split") == "validation")


def _input_columns() -> list[str]:
    return FRAUD_FEATURES + [f"{c}_missing" for c in FRAUD_FEATURES]


def train_boosted_trees(table: DataFrame, model_path: str) -> tuple[PipelineModel, DataFrame]:
    """Fit weighted boosted trees on 'train' rows with early stopping on 'validation' rows, save
    and reload the model, and score the labelled 'test' rows."""
    data = model_inputs(table).cache()
    fit_rows = data.where(F.col("split").isin("train", "validation"))
    model = md.save_and_reload(md.boosted_trees(_input_columns(), "label", "weight", "is_validation").fit(fit_rows),
                               model_path)
    scored = model.transform(data.where(F.col("split") == "test"))
    return model, scored.select("transaction_id", F.col("is_fraud").cast("int"), md.positive_probability().alias("score"))


def train_boosted_trees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted boosted trees on leak-free transaction features, scored on the test period."""
    table = stored_features(spark, data_dir)
    return train_boosted_trees(table, work_dir(spark, "boosted-trees") + "/model")[1]


def train_logistic(table: DataFrame, model_path: str | None = None):
    """Logistic regression on training-row standardised features (nulls as 0 with indicators).

    Returns the model, all rows of ``table`` with scaled features, and the names of these.
    """
    data = model_inputs(table, labelled_only=False)
    cols = _input_columns()
    is_train = (F.col("split") == "train") & F.col("label").isNotNull()
    train = data.where(is_train)
    stats = cr.fit_standardizer(train, cols)
    keep = ["transaction_id", "is_fraud", "label", "weight", "split"]
    # Scaling is cheap arithmetic on the stored inputs, so its 44 columns are not stored as well.
    scaled = cr.apply_standardizer(data, stats, cols, prefix="s_", keep=keep)
    names = [f"s_{c}" for c in cols]
    model = md.logistic(names, "label", "weight").fit(scaled.where(is_train))
    if model_path:
        model = md.save_and_reload(model, model_path)
    return model, scaled, names


def train_logistic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpretable logistic baseline on the boosted trees' features and split."""
    table = stored_features(spark, data_dir)
    model, scaled, _ = train_logistic(table)
    return model.transform(scaled.where((F.col("split") == "test") & F.col("label").isNotNull())).select(
        "transaction_id", F.col("is_fraud").cast("int"), md.positive_probability().alias("score"))


def anomaly_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation-forest anomaly score of every transaction from amount, hour and behaviour features."""
    bronze = load_bronze(spark, data_dir, ["account_id", "device_id"])
    rows = (bronze.select("transaction_id", "amount", F.hour("event_time").alias("hour"))
            .join(fe.velocity_features(bronze).drop("spike"), "transaction_id")
            .join(fe.device_reuse_feature(bronze), "transaction_id"))
    feats = ["amount", "hour", "secs_since_last", "count_1h", "count_24h", "amount_ratio", "other_accounts_7d"]
    return md.isolation_forest_scores(rows, feats, trees=100, sample_size=256, contamination=0.01, seed=42)


def tree_model_version(model: PipelineModel, kind: str = "gbt") -> str:
    """A name made from the model's trees, so that equal models have equal versions wherever they are stored."""
    trees = model.stages[-1].toDebugString.split("\n", 1)[1]  # the first line names the object, not its content
    return f"{kind}-" + hashlib.sha256(trees.encode()).hexdigest()[:12]


def score_transactions_batch(table: DataFrame, model_path: str, log_path: str) -> DataFrame:
    """Scores every row of a feature table with a saved model, adds the scores to the log and returns them."""
    model = PipelineModel.load(model_path)
    inputs = table
    for c in FRAUD_FEATURES:
        inputs = inputs.withColumn(f"{c}_missing", F.col(c).isNull().cast("double")).withColumn(
            c, F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
    run = f"run-{uuid.uuid4().hex}"
    model.transform(inputs).select(
        "transaction_id", F.struct(*FRAUD_FEATURES).alias("features"), md.positive_probability().alias("score"),
        F.lit(tree_model_version(model)).alias("model_version"), F.current_timestamp().alias("scored_at"),
        F.lit(run).alias("run_id")).write.mode("append").partitionBy("run_id").parquet(log_path)
    return table.sparkSession.read.parquet(log_path).where(F.col("run_id") == run).drop("run_id")


def score_transactions_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every bronze transaction with a saved boosted-trees model and log features, score and version."""
    table = stored_features(spark, data_dir)
    out = work_dir(spark, "scoring")
    train_boosted_trees(table, f"{out}/model")
    return score_transactions_batch(table, f"{out}/model", f"{out}/score_log")


def contribution_array(model, names: list[str]) -> F.Column:
    """Exact additive contributions of a logistic model: coefficient times the standardised value
    (the training mean is 0 after scaling), in log-odds, one (feature, contribution) for each name."""
    coef = [float(c) for c in model.stages[-1].coefficients]
    return F.array(*[F.struct(F.lit(n[2:]).alias("feature"), (F.col(n) * coef[i]).alias("contribution"))
                     for i, n in enumerate(names)])


def contributions(model, scaled: DataFrame, names: list[str]) -> DataFrame:
    """``contribution_array`` with one row per (transaction, feature)."""
    return scaled.select("transaction_id", F.explode(contribution_array(model, names)).alias("c")).select("transaction_id", "c.*")


def main_reasons(rows: DataFrame, model, names: list[str], number: int = 5) -> DataFrame:
    """The ``number`` largest contributions of each row by absolute value, ties by name, ranked from 1.

    They are sorted within the row, so nothing is shuffled.
    """
    by_size = F.array_sort(F.transform(contribution_array(model, names), lambda c: F.struct(
        (-F.abs(c["contribution"])).alias("order"), c["feature"].alias("feature"), c["contribution"].alias("contribution"))))
    return rows.select("transaction_id", F.posexplode(F.slice(by_size, 1, number)).alias("_at", "_c")).select(
        "transaction_id", (F.col("_at") + 1).alias("reason_rank"), "_c.feature", "_c.contribution")


def explain_decisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every transaction: the five main reason codes by absolute contribution, with the global rank of
    each feature by mean absolute contribution."""
    table = stored_features(spark, data_dir)
    model, scaled, names = train_logistic(table)
    importance = contributions(model, scaled, names).groupBy("feature").agg(
        F.avg(F.abs("contribution")).alias("mean_abs_contribution"))
    ranked = importance.withColumn("importance_rank", F.row_number().over(
        Window.orderBy(F.col("mean_abs_contribution").desc(), F.col("feature").asc())))
    # One row per feature, so the ranking is small enough to broadcast.
    return main_reasons(scaled, model, names).join(F.broadcast(ranked), "feature").select(
        "transaction_id", F.col("reason_rank").cast("int"), "feature", "contribution", "mean_abs_contribution",
        F.col("importance_rank").cast("int"))


def adverse_action_notices(log: DataFrame, contrib: DataFrame) -> DataFrame:
    """A notice for each declined row of the score log: the four reasons that spoke most against the
    transaction, and a response due 30 days after the decision.

    ``contrib`` has the contributions of features by transaction. A decline without any still gets a notice, with null reasons.
    """
    declined = log.where(decision_tier(F.col("risk_score")) == "decline")
    w = Window.partitionBy("transaction_id").orderBy(F.col("contribution").desc(), F.col("feature").asc())
    against = contrib.where(F.col("contribution") > 0).join(declined.select("transaction_id"), "transaction_id", "left_semi")
    top = against.withColumn("r", F.row_number().over(w)).where(F.col("r") <= 4)
    reasons = top.groupBy("transaction_id").agg(F.array_sort(F.collect_list(F.struct("r", "feature"))).alias("_r"))
    date = utc_date("scored_at")
    return declined.join(reasons, "transaction_id", "left").select(
        "score_id", "transaction_id", "account_id", F.col("risk_score").alias("score"),
        F.transform("_r", lambda x: x["feature"]).alias("reasons"), date.alias("decision_date"),
        F.date_add(date, 30).alias("response_due"))


def adverse_action_notices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverse-action notices for every declined decision of the scoring service."""
    table = stored_features(spark, data_dir)
    log = read_table(spark, data_dir, "score_log")
    model, scaled, names = train_logistic(table)
    # Only declined transactions need reasons; leaving the others out first spares shuffling all their contributions.
    declined = log.where(decision_tier(F.col("risk_score")) == "decline").select("transaction_id")
    return adverse_action_notices(log, contributions(model, scaled.join(declined, "transaction_id", "left_semi"), names))


def behaviour_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 128-dimensional behaviour vector per account from its transaction tokens."""
    from riskloom.operators.embeddings import behaviour_embeddings
    return behaviour_embeddings(load_bronze(spark, data_dir), 128)


def combined_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 128-dimensional vector per account, from its behaviour and its place in the device graph."""
    from riskloom.operators.embeddings import behaviour_embeddings, combine_embeddings, graph_embeddings
    bronze = load_bronze(spark, data_dir)
    places = graph_embeddings(*gr.device_graph(bronze), 64).where(F.col("vertex").startswith("acct:")).select(
        F.expr("substring(vertex, 6)").alias("account_id"), "embedding")
    return combine_embeddings(behaviour_embeddings(bronze, 128), places, "account_id", 128)


def similar_to_fraud_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1,000 accounts whose behaviour vectors are most similar to those of accounts with confirmed fraud."""
    from riskloom.operators.embeddings import behaviour_embeddings, closest_to_seeds
    bronze = load_bronze(spark, data_dir)
    vecs = behaviour_embeddings(bronze, 128)
    checkpoint_dir_ready(spark)
    vecs = vecs.checkpoint(eager=True)
    seeds = bronze.where(F.col("is_fraud") == 1).select("account_id").distinct()
    return closest_to_seeds(vecs, seeds)


def graph_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 64-dimensional vector per account and device from random walks on the device graph."""
    from riskloom.operators.embeddings import graph_embeddings
    return graph_embeddings(*gr.device_graph(load_bronze(spark, data_dir, ["account_id", "device_id"])), 64)


def checkpoint_dir_ready(spark: SparkSession) -> str:
    from riskloom.session import checkpoint_dir
    return checkpoint_dir(spark)


def _ap_of(scored: DataFrame) -> float | None:
    from riskloom.operators.evaluation import average_precision
    row = average_precision(scored.select(F.col("label").cast("int").alias("label"),
                                          md.positive_probability().alias("risk_score")), []).first()
    return None if row is None else row["ap"]


def random_search(table: DataFrame, trials: int = 8, rungs: tuple[int, ...] = (10, 30, 60), seed: int = 42) -> DataFrame:
    """Seeded random search over boosted-tree settings by validation average precision, with
    successive halving: every trial trains briefly, and only the better half goes on to
    train longer at each rung."""
    import numpy as np
    rng = np.random.default_rng(seed)
    checkpoint_dir_ready(table.sparkSession)
    data = model_inputs(table).checkpoint(eager=True)
    train = data.where(F.col("split") == "train").cache()
    valid = data.where(F.col("split") == "validation").cache()
    cands = [{"trial": i + 1, "max_depth": int(rng.integers(3, 9)), "step_size": float(rng.uniform(0.02, 0.2)),
              "subsampling": float(rng.uniform(0.6, 1.0))} for i in range(trials)]
    results, alive = [], cands
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from concurrent.futures import ThreadPoolExecutor

    def trial(c, iters):
        gbt = GBTClassifier(featuresCol="_features", labelCol="label", weightCol="weight", maxIter=iters,
                            maxDepth=c["max_depth"], stepSize=c["step_size"], subsamplingRate=c["subsampling"],
                            featureSubsetStrategy="0.8", maxBins=64, seed=seed)
        model = Pipeline(stages=[VectorAssembler(inputCols=_input_columns(), outputCol="_features"), gbt]).fit(train)
        return c, _ap_of(model.transform(valid))

    for r, iters in enumerate(rungs):
        # Trials of one rung are independent fits, submitted to Spark concurrently.
        with ThreadPoolExecutor(max_workers=max(1, min(8, len(alive)))) as pool:
            scored = list(pool.map(lambda c: trial(c, iters), alive))
        scored.sort(key=lambda x: -(x[1] if x[1] is not None else -1))
        keep = max(1, len(scored) // 2) if r < len(rungs) - 1 else len(scored)
        for i, (c, ap) in enumerate(scored):
            results.append((c["trial"], c["max_depth"], c["step_size"], c["subsampling"], r + 1, iters, ap, i < keep))
        alive = [c for c, _ in scored[:keep]]
    return table.sparkSession.createDataFrame(
        results, "trial int, max_depth int, step_size double, subsampling double, rung int, max_iter int, "
                 "validation_ap double, advanced boolean")


def random_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded random search for the fraud model with early dropping of weak trials."""
    return random_search(stored_features(spark, data_dir))


def nested_cv(table: DataFrame, outer: int = 5, inner: int = 3, regs: tuple[float, ...] = (0.001, 0.01, 0.1),
              seed: int = 42) -> DataFrame:
    """Tuned-model quality by nested cross-validation: folds are whole accounts (seeded hash),
    each outer fold is scored by a logistic model tuned on three inner folds of the rest.

    The models of all folds and penalties are fitted together, in a few passes over the table.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    data, cols = model_inputs(table), _input_columns()
    rows = cr.apply_standardizer(data, cr.fit_standardizer(data, cols), cols, prefix="s_", keep=[
        "label", "weight", *[F.floor(unit_hash("account_id", draw) * folds).cast("int").alias(name)
                             for name, draw, folds in (("outer", seed, outer), ("inner", seed + 1, inner))]])
    names = [f"s_{c}" for c in cols]
    fits = [fm.Fit(k, j, reg) for k in range(outer) for reg in regs for j in (*range(inner), None)]
    path = work_dir(table.sparkSession, "nested-cv")
    fm.held_out_scores(rows, names, fits, fm.fit_folds(rows, names, fits)).write.partitionBy("fit").parquet(path)
    judged = table.sparkSession.read.schema("label int, risk_score double, fit int").parquet(path)
    held = {fits[r["fit"]]: r for r in average_precision(judged, ["fit"]).join(judged.groupBy("fit").agg(
        F.count(F.lit(1)).alias("n")), "fit").collect()}
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk_score", metricName="areaUnderPR")

    def area(at: int) -> float:
        return evaluator.evaluate(judged.where(F.col("fit") == at))

    inner_fits = [at for at, f in enumerate(fits) if f.inner is not None and f in held]
    with ThreadPoolExecutor(max_workers=8) as pool:
        areas = {fits[at]: a for at, a in zip(inner_fits, pool.map(area, inner_fits))}
    results = []
    for k in range(outer):
        tuned = {reg: [a for f, a in areas.items() if (f.outer, f.reg) == (k, reg)] for reg in regs}
        mean = {reg: sum(found) / max(1, len(found)) for reg, found in tuned.items()}
        best = max(regs, key=mean.get)
        own = held.get(fm.Fit(k, None, best))
        results.append((k + 1, float(best), mean[best], own and own["ap"], own["n"] if own else 0))
    return table.sparkSession.createDataFrame(
        results, "outer_fold int, reg_param double, inner_pr_auc double, outer_ap double, outer_rows bigint")


def nested_cv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five outer scoring folds, each tuned by three inner folds."""
    return nested_cv(stored_features(spark, data_dir))


def robustness_augment(table: DataFrame, epsilon: float = 0.1) -> DataFrame:
    """Training rows plus copies shifted by ``epsilon`` along the sign of the logistic loss gradient
    with respect to the (standardised) features: sign((p - y) * coefficient)."""
    model, scaled, names = train_logistic(table)
    train = model.transform(scaled.where(F.col("split") == "train"))
    coef = [float(c) for c in model.stages[-1].coefficients]
    p = md.positive_probability()
    orig = train.select("transaction_id", F.lit(False).alias("augmented"), F.col("label").cast("int").alias("label"),
                        F.array(*names).alias("features"))
    shifted = train.select("transaction_id", F.lit(True).alias("augmented"), F.col("label").cast("int").alias("label"),
                           F.array(*[F.col(n) + epsilon * F.signum((p - F.col("label")) * coef[i])
                                     for i, n in enumerate(names)]).alias("features"))
    return orig.unionByName(shifted)


def robustness_augment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows and their gradient-sign perturbed copies for robust training."""
    return robustness_augment(stored_features(spark, data_dir))
