"""Laws of the model jobs: hold-out quality against simple baselines, reload identity and
anomaly-score shape."""

import tempfile

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from riskloom.functions.columns import unit_hash, unit_hash_below
from riskloom.operators import models as md
from riskloom.operators.evaluation import average_precision
from riskloom.plans import models as mp


def _majority_share(df, label):
    rows = df.groupBy(label).count().collect()
    return max(r["count"] for r in rows) / sum(r["count"] for r in rows)


def test_credit_study_laws(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="riskloom-study-")
    rows = {r["model"]: r for r in mp.credit_default_study(spark, sf_dir, out, split_sizes=[10, 250],
                                                           depths=[3, 7]).collect()}
    assert set(rows) == {"decision_tree", "tuned_tree", "random_forest"}
    n = {r["test_rows"] for r in rows.values()}
    assert len(n) == 1
    total = spark.read.parquet(f"{sf_dir}/credit_accounts.parquet").count()
    assert 0.18 <= n.pop() / total <= 0.22
    _, test, _ = mp.credit_frame(spark, sf_dir)
    majority = _majority_share(test, "is_default")
    for name, r in rows.items():
        assert r["tp"] + r["fp"] + r["tn"] + r["fn"] == r["test_rows"]
        if name != "decision_tree":
            # A fully grown tree overfits the noisy labels; only the tuned models must hold the baseline.
            assert r["accuracy"] >= majority - 0.01
    PipelineModel.load(f"{out}/tuned_tree")


def test_grid_search_table(spark, sf_dir):
    train, _, names = mp.credit_frame(spark, sf_dir)
    model, grid = md.grid_search_tree(train, names, "is_default", split_sizes=[10, 90], depths=[1, 5])
    rows = grid.collect()
    assert len(rows) == 4 and sum(r["chosen"] for r in rows) == 1
    best = max(r["cv_accuracy"] for r in rows)
    assert [r for r in rows if r["chosen"]][0]["cv_accuracy"] == best


def test_forest_beats_majority(spark, sf_dir):
    pred = mp.train_random_forest_job(spark, sf_dir)
    acc = pred.select(F.avg((F.col("prediction") == F.col("is_default")).cast("double"))).first()[0]
    assert acc >= _majority_share(pred, "is_default")
    assert pred.where("probability < 0 or probability > 1").count() == 0


def test_boosted_trees_quality_and_reload(spark, sf_dir):
    table = mp.feature_table(mp.load_bronze(spark, sf_dir), mp.read_kyc(spark, sf_dir))
    path = tempfile.mkdtemp(prefix="riskloom-gbt-") + "/model"
    model, scored = mp.train_boosted_trees(table, path)
    scored = scored.cache()
    rate = scored.select(F.avg("is_fraud")).first()[0]
    ap = average_precision(scored.withColumn("g", F.lit(1)).withColumnRenamed("score", "risk_score")
                           .withColumnRenamed("is_fraud", "label"), ["g"]).first()["ap"]
    assert ap >= 2 * rate
    log_path = tempfile.mkdtemp(prefix="riskloom-log-") + "/log"
    logged = mp.score_transactions_batch(table, path, log_path)
    assert logged.count() == table.count() == spark.read.parquet(log_path).count()
    assert [r[0] for r in logged.select("model_version").distinct().collect()] == [mp.tree_model_version(model)]
    both = scored.join(logged.select("transaction_id", F.col("score").alias("again")), "transaction_id")
    assert both.count() == scored.count() and both.where("abs(score - again) > 1e-9").count() == 0


def test_anomaly_scores_shape(spark, sf_dir):
    scores = mp.anomaly_scores_job(spark, sf_dir).cache()
    n = scores.count()
    flagged = scores.where("is_anomaly").count()
    assert 0.005 * n <= flagged <= 0.02 * n
    assert scores.where("score < 0 or score > 1").count() == 0
    labels = mp.load_bronze(spark, sf_dir).select("transaction_id", "is_fraud")
    means = {r["is_fraud"]: r["m"] for r in scores.join(labels, "transaction_id").groupBy("is_fraud")
             .agg(F.avg("score").alias("m")).collect()}
    assert means[1] > means[0]


def test_truncated_trees_equal_shallower_fits(spark, sf_dir):
    import math
    from riskloom.functions.columns import unit_hash
    train, _, names = mp.credit_frame(spark, sf_dir)
    _, grid = md.grid_search_tree(train, names, "is_default", split_sizes=[30], depths=[2, 5])
    data = train.withColumn("_fold", F.floor(unit_hash(F.concat_ws(":", F.col("id"), F.col("is_default")), 42) * 5)
                            .cast("int"))
    for r in grid.collect():
        accs = []
        for k in range(5):
            m = md.tree_pipeline(names, "is_default", r["max_depth"], math.ceil(r["split_size"] / 2)).fit(
                data.where(F.col("_fold") != k))
            accs.append(m.transform(data.where(F.col("_fold") == k)).select(
                F.avg((F.col("prediction") == F.col("is_default")).cast("double"))).first()[0])
        assert abs(r["cv_accuracy"] - sum(accs) / 5) < 1e-12


def test_random_search_halves_trials(spark, sf_dir):
    table = mp.feature_table(mp.load_bronze(spark, sf_dir), mp.read_kyc(spark, sf_dir))
    rows = mp.random_search(table, trials=4, rungs=(3, 6)).collect()
    first = [r for r in rows if r["rung"] == 1]
    second = [r for r in rows if r["rung"] == 2]
    assert len(first) == 4 and len(second) == 2
    assert {r["trial"] for r in second} == {r["trial"] for r in first if r["advanced"]}
    best_first = sorted((r["validation_ap"] for r in first), reverse=True)[:2]
    assert sorted((r["validation_ap"] for r in first if r["advanced"]), reverse=True) == best_first


def test_isolation_trees_are_walked_to_their_leaves():
    rows = [(0, 0, 5.0, 1, 2, 7), (1, -1, 0.0, -1, -1, 3), (2, 1, 1.0, 3, 4, 4), (3, -1, 0.0, -1, -1, 1), (4, -1, 0.0, -1, -1, 3)]
    nodes = [dict(zip(("node", "feature", "split", "left", "right", "size"), r)) for r in rows]
    feature, split, children, length, steps = md._walkable(nodes)
    assert steps == 2
    for x, leaf, depth in (((4.0, 9.0), 1, 1), ((5.0, 0.0), 3, 2), ((6.0, 1.0), 4, 2), ((float("nan"), 0.0), 3, 2)):
        at = 0
        for _ in range(steps):
            at = children[2 * at + (x[feature[at]] < split[at])]
        assert at == leaf and length[at] == depth + md._c(rows[leaf][5])


def test_draws_below_a_limit_are_those_of_the_unit_hash(spark):
    rows = spark.range(2000).select(F.col("id").cast("string").alias("key"))
    for limit in (0.0, 0.013, 0.5, 1.0):
        assert rows.where(unit_hash_below("key", 7, limit) != (unit_hash("key", 7) < limit)).isEmpty()


def test_main_reasons_are_found_without_a_shuffle(spark):
    rows = spark.createDataFrame([("t1", 1.0, -3.0, 1.0), ("t2", 0.0, 0.5, 2.0)], "transaction_id string, s_b double, s_c double, s_a double")
    data = rows.select("transaction_id", "s_b", "s_c", "s_a", F.lit(1.0).alias("weight"), (F.col("s_a") > 1).cast("double").alias("label"))
    names = ["s_b", "s_c", "s_a"]
    model = md.logistic(names, "label", "weight").fit(data)
    found = mp.main_reasons(data, model, names, 2)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    coef = dict(zip("bca", model.stages[-1].coefficients))
    for t, b, c, a in rows.collect():
        order = sorted((-abs(coef[n] * x), n) for n, x in zip("bca", (b, c, a)))[:2]
        got = sorted((r["reason_rank"], r["feature"]) for r in found.collect() if r["transaction_id"] == t)
        assert got == [(k + 1, n) for k, (_, n) in enumerate(order)]


def test_forest_in_parts_votes_like_its_parts_together(spark):
    rows = spark.range(300).select("id", (F.col("id") % 17).cast("double").alias("a"), (F.col("id") % 5).cast("double").alias("b"),
                                   (F.col("id") % 17 * (F.col("id") % 5) % 3 == 0).cast("double").alias("label"))
    out = tempfile.mkdtemp(prefix="riskloom-forest-")
    parts = md.fit_forest_in_parts(rows, ["a", "b"], "label", f"{out}/model", trees=5, rows_at_once=600)
    assert [size for _, size in parts] == [2, 2, 1]
    scored = {r["id"]: r for r in md.score_forest_in_parts(rows, parts, f"{out}/votes").collect()}
    shares = [{r["id"]: r["p"] * size for r in PipelineModel.load(path).transform(rows).select(
        "id", md.positive_probability().alias("p")).collect()} for path, size in parts]
    assert len(scored) == 300
    for k, r in scored.items():
        assert abs(r["probability"] - sum(s[k] for s in shares) / 5) < 1e-12
        assert r["prediction"] == (r["probability"] > 0.5)


def test_trees_are_scored_at_all_depths_in_one_walk(spark):
    # x <= 1 leads to a leaf that says 0; other rows are split by y at 5 into 1 and 0. Cut at depth 1, they say 1.
    tree = (np.array([0, 0, 1, 0, 0]), np.array([1.0, 0.0, 5.0, 0.0, 0.0]), np.array([[1, 2], [1, 1], [3, 4], [3, 3], [4, 4]]),
            np.array([0.0, 0.0, 1.0, 1.0, 0.0]))
    rows = spark.createDataFrame([(1.0, 9.0, 0), (2.0, 5.0, 1), (2.0, 6.0, 0), (float("nan"), 6.0, 0)], "x double, y double, label int")
    assert md.truncated_accuracy(rows, [(10, tree)], ["x", "y"], "label", [0, 1, 2, 4]) == {
        (10, 0): 0.75, (10, 1): 0.5, (10, 2): 1.0, (10, 4): 1.0}


def test_account_history_is_added_without_moving_its_rows_again(spark, sf_dir):
    table = mp.history_table(mp.load_bronze(spark, sf_dir), mp.read_kyc(spark, sf_dir))
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("Window")] and "Join" not in plan[:plan.index("Window")]


def test_models_read_stored_features(spark, sf_dir):
    stored = mp.stored_features(spark, sf_dir)
    model, scaled, _ = mp.train_logistic(stored)
    # Every pass of a model or of scoring reads files; none computes the history of accounts and devices again.
    assert not any(step in scaled._jdf.queryExecution().toString() for step in ("Window", "Exchange", "Join"))
    fresh = mp.feature_table(mp.load_bronze(spark, sf_dir), mp.read_kyc(spark, sf_dir)).drop("computed_at")
    assert stored.drop("computed_at").exceptAll(fresh).count() == 0 and stored.count() == fresh.count()
