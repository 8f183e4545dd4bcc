"""Model training, scoring and explanation on Spark MLlib, plus a distributed isolation forest.

Models are MLlib pipelines: fitting runs as Spark jobs over the partitions of the
training table, and saved pipelines reload with identical predictions.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import unit_hash, unit_hash_below
from riskloom.session import work_dir

# Split sizes 10, 30, ..., 490 and depths 1, 3, ..., 19: the credit study's tuning grid.
TREE_SPLIT_SIZES = list(range(10, 500, 20))
TREE_DEPTHS = list(range(1, 20, 2))


def positive_probability(col: str = "probability") -> F.Column:
    return vector_to_array(F.col(col)).getItem(1)


def confusion_row(pred: DataFrame, name: str, label: str = "is_default") -> DataFrame:
    """(model, test_rows, tp, fp, tn, fn, accuracy) of a prediction table."""
    p, y = F.col("prediction") == 1, F.col(label) == 1
    agg = pred.agg(F.count(F.lit(1)).alias("test_rows"), F.count_if(p & y).alias("tp"), F.count_if(p & ~y).alias("fp"),
                   F.count_if(~p & ~y).alias("tn"), F.count_if(~p & y).alias("fn"))
    return agg.select(F.lit(name).alias("model"), "test_rows", "tp", "fp", "tn", "fn",
                      F.try_divide((F.col("tp") + F.col("tn")).cast("double"), F.col("test_rows").cast("double"))
                      .alias("accuracy"))


def tree_pipeline(features: list[str], label: str, max_depth: int = 30, min_instances: int = 1,
                  seed: int = 42) -> Pipeline:
    """An unpruned Gini tree (MLlib caps depth at 30). Rows keep the node they are at, so that a deep tree isn't sent to
    every task for each level."""
    tree = DecisionTreeClassifier(featuresCol="_features", labelCol=label, impurity="gini", maxDepth=max_depth,
                                  minInstancesPerNode=min_instances, maxBins=64, cacheNodeIds=True, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="_features"), tree])


def forest_pipeline(features: list[str], label: str, trees: int = 100, seed: int = 42, max_depth: int = 30) -> Pipeline:
    """Gini trees on samples of rows and features, unpruned unless ``max_depth`` is less than MLlib's cap of 30."""
    forest = RandomForestClassifier(featuresCol="_features", labelCol=label, numTrees=trees, maxDepth=max_depth,
                                    maxBins=64, featureSubsetStrategy="sqrt", cacheNodeIds=True, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="_features"), forest])


def fit_forest_in_parts(train: DataFrame, features: list[str], label: str, path: str, trees: int = 100, seed: int = 42,
                        rows_at_once: int = 1_000_000) -> list[tuple[str, int]]:
    """An unpruned forest, fitted and saved in parts: (path, number of trees) of each.

    MLlib holds the nodes of all trees that it fits together on the driver, and an unpruned tree has about
    as many as there are noisy rows. A part therefore has ``rows_at_once`` rows over all its trees, or one tree, and
    is saved before the next is fitted. A small table gives one part.
    """
    most = max(1, rows_at_once // max(1, train.count()))
    parts = []
    for first in range(0, trees, most):
        size = min(most, trees - first)
        part = f"{path}/part-{len(parts):03d}"
        forest_pipeline(features, label, size, seed + len(parts)).fit(train).write().save(part)
        parts.append((part, size))
    return parts


def score_forest_in_parts(rows: DataFrame, parts: list[tuple[str, int]], out_dir: str) -> DataFrame:
    """Rows with the ``prediction`` and ``probability`` (of class 1) of a forest saved in parts.

    Each part adds its trees' votes to those of the parts before, and the result is stored under ``out_dir`` (a new
    folder), so that only one part is loaded at a time.
    """
    spark, columns = rows.sparkSession, rows.columns
    voted = rows.select("*", F.lit(0.0).alias("_no"), F.lit(0.0).alias("_yes"))
    for k, (part, _) in enumerate(parts):
        votes = vector_to_array("rawPrediction")
        PipelineModel.load(part).transform(voted).select(
            *columns, (F.col("_no") + votes[0]).alias("_no"), (F.col("_yes") + F.coalesce(F.get(votes, 1), F.lit(0.0))).alias("_yes")
        ).write.parquet(f"{out_dir}/votes-{k:03d}")
        voted = spark.read.parquet(f"{out_dir}/votes-{k:03d}")
    return voted.select(*columns, (F.col("_yes") > F.col("_no")).cast("double").alias("prediction"),
                        (F.col("_yes") / (F.col("_no") + F.col("_yes"))).alias("probability"))


def tree_nodes(tree_model, path: str) -> tuple:
    """(feature, threshold, children, prediction) of a fitted MLlib decision tree's nodes, as arrays from the root on.

    The tree is saved to ``path`` and its node table read back. Leaves lead to themselves. A row goes to the first
    child if its feature is at most the threshold, else to the second.
    """
    tree_model.write().save(path)
    n = SparkSession.active().read.parquet(f"{path}/data").select(
        "id", "prediction", "leftChild", "rightChild", F.col("split.featureIndex").alias("feature"),
        F.get("split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold")).toPandas().sort_values("id")
    leaf = (n["leftChild"] < 0).to_numpy()
    children = np.where(leaf[:, None], n[["id", "id"]].to_numpy(), n[["leftChild", "rightChild"]].to_numpy())
    return (np.where(leaf, 0, n["feature"].to_numpy()), np.where(leaf, 0.0, n["threshold"].to_numpy(dtype="float64")), children,
            n["prediction"].to_numpy())


def _count_hits(trees, features: list[str], label: str, depths: list[int]):
    """Right predictions of each (tree, depth) by batch: a tree cut at a depth answers with the majority class of the
    node reached there, exactly what MLlib fits with maxDepth = depth (splits never depend on it)."""
    def fn(batches):
        for pdf in batches:
            x, y, every, hits = pdf[features].to_numpy(dtype="float64"), pdf[label].to_numpy(), np.arange(len(pdf)), []
            for name, (feature, threshold, children, prediction) in trees.value:
                at = np.zeros(len(pdf), dtype=np.int64)
                for depth in range(max(depths) + 1):
                    if depth in depths:
                        hits.append((name, depth, int((prediction[at] == y).sum()), len(pdf)))
                    at = children[at, np.where(x[every, feature[at]] <= threshold[at], 0, 1)]
            yield pd.DataFrame(hits, columns=["tree", "depth", "hits", "n"])
    return fn


def truncated_accuracy(rows: DataFrame, trees: list[tuple[int, tuple]], features: list[str], label: str,
                       depths: list[int]) -> dict[tuple[int, int], float]:
    """Accuracy on ``rows`` of every named tree (see ``tree_nodes``) cut at every depth, by (name, depth)."""
    shared = rows.sparkSession.sparkContext.broadcast(trees)
    hits = rows.select(*features, label).mapInPandas(_count_hits(shared, features, label, depths), "tree int, depth int, hits long, n long")
    found = hits.groupBy("tree", "depth").agg(F.sum("hits").alias("hits"), F.sum("n").alias("n")).collect()
    shared.unpersist()
    return {(r["tree"], r["depth"]): r["hits"] / r["n"] for r in found if r["n"]}


def grid_search_tree(train: DataFrame, features: list[str], label: str, folds: int = 5, seed: int = 42,
                     split_sizes: list[int] = TREE_SPLIT_SIZES, depths: list[int] = TREE_DEPTHS,
                     parallelism: int = 8):
    """Cross-validated accuracy of a tree over (split size, depth); returns (best refit model, grid table).

    For each split size and fold one tree is grown to the largest depth; shallower trees
    are its truncations (MLlib chooses every split independently of maxDepth), so the
    25 x 10 x 5 grid needs 125 fits, run ``parallelism`` at a time, and one walk of the held-out
    fold down each tree scores every depth. Folds come from a seeded hash of
    the row key and label, so they are repeatable and independent of partitioning. MLlib
    has no minimum split size; a split size s maps to at least ceil(s / 2) rows per child.
    """
    from concurrent.futures import ThreadPoolExecutor

    from riskloom.session import checkpoint_dir
    checkpoint_dir(train.sparkSession)
    data = train.withColumn("_fold", F.floor(unit_hash(F.concat_ws(":", F.col("id"), F.col(label)), seed) * folds)
                            .cast("int")).checkpoint(eager=True)
    deepest, out = max(depths), work_dir(train.sparkSession, "tree-grid")
    acc: dict[tuple[int, int], list[float]] = {}
    for k in range(folds):
        fit_rows = data.where(F.col("_fold") != k).cache()

        def fit(s: int):
            model = tree_pipeline(features, label, deepest, max(1, math.ceil(s / 2)), seed).fit(fit_rows)
            return s, tree_nodes(model.stages[-1], f"{out}/fold-{k}-{s}")

        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            trees = list(pool.map(fit, split_sizes))
        for at, share in truncated_accuracy(data.where(F.col("_fold") == k), trees, features, label, depths).items():
            acc.setdefault(at, []).append(share)
        fit_rows.unpersist()
    rows = [(s, max(1, math.ceil(s / 2)), d, float(sum(acc[s, d]) / len(acc[s, d]))) for s in split_sizes for d in depths]
    best = max(rows, key=lambda r: (r[3], -r[2], -r[0]))
    model = tree_pipeline(features, label, best[2], best[1], seed).fit(train)
    table = train.sparkSession.createDataFrame(
        [(r[0], r[1], r[2], r[3], r == best) for r in rows],
        "split_size int, min_instances_per_node int, max_depth int, cv_accuracy double, chosen boolean")
    return model, table


def boosted_trees(features: list[str], label: str, weight: str, validation: str, seed: int = 42,
                  max_iter: int = 200) -> Pipeline:
    """Weighted gradient-boosted trees: step 0.05, depth 6, 0.8 row and feature sampling, early
    stopping on the validation rows."""
    gbt = GBTClassifier(featuresCol="_features", labelCol=label, weightCol=weight, stepSize=0.05, maxDepth=6,
                        subsamplingRate=0.8, featureSubsetStrategy="0.8", maxIter=max_iter,
                        validationIndicatorCol=validation, validationTol=0.001, maxBins=64, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="_features", handleInvalid="keep"), gbt])


def logistic(features: list[str], label: str, weight: str, reg: float = 0.01) -> Pipeline:
    lr = LogisticRegression(featuresCol="_features", labelCol=label, weightCol=weight, regParam=reg,
                            elasticNetParam=0.0, maxIter=100)
    return Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="_features"), lr])


def save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


# Isolation forest (Liu, Ting and Zhou, 2008): trees are grown on small key-hash samples,
# one pandas group per tree; the forest (trees x at most 2 * sample nodes) is broadcast and
# rows are scored partition by partition.

def _c(n: float) -> float:
    """Average unsuccessful-search path length of a binary search tree over n points."""
    if n <= 1:
        return 0.0
    return 2.0 * (math.log(n - 1) + 0.5772156649) - 2.0 * (n - 1) / n


def _grow_tree(x, rng, max_depth: int):
    """Nodes as rows: (node, feature, split, left, right, size); leaves have feature -1."""
    import numpy as np
    nodes = []

    def build(idx, depth):
        node = len(nodes)
        nodes.append(None)
        sub = x[idx]
        if depth >= max_depth or len(idx) <= 1:
            nodes[node] = (node, -1, 0.0, -1, -1, len(idx))
            return node
        spans = sub.max(axis=0) - sub.min(axis=0)
        usable = [j for j in range(x.shape[1]) if spans[j] > 0]
        if not usable:
            nodes[node] = (node, -1, 0.0, -1, -1, len(idx))
            return node
        f = usable[rng.integers(len(usable))]
        split = rng.uniform(sub[:, f].min(), sub[:, f].max())
        left = build(idx[sub[:, f] < split], depth + 1)
        right = build(idx[sub[:, f] >= split], depth + 1)
        nodes[node] = (node, f, float(split), left, right, len(idx))
        return node

    build(np.arange(len(x)), 0)
    return nodes


def _fit_trees(features: list[str], sample_size: int, seed: int):
    def fn(pdf):
        import numpy as np
        import pandas as pd
        tree = int(pdf["tree"].iloc[0])
        pdf = pdf.sort_values("_key", kind="mergesort")
        x = pdf[features].to_numpy(dtype="float64")
        rng = np.random.default_rng([seed, tree])
        if len(x) > sample_size:
            x = x[rng.choice(len(x), sample_size, replace=False)]
        nodes = _grow_tree(x, rng, int(math.ceil(math.log2(max(sample_size, 2)))))
        out = pd.DataFrame(nodes, columns=["node", "feature", "split", "left", "right", "size"])
        out.insert(0, "tree", tree)
        return out
    return fn


def _walkable(nodes: list) -> tuple:
    """(feature, split, children, path length, steps to the deepest leaf) of a tree's nodes in order.

    Leaves lead to themselves, so that all rows can take the same number of steps.
    """
    depth = [0] * len(nodes)
    for k, n in enumerate(nodes):  # parents come before their children
        if n["feature"] >= 0:
            depth[n["left"]] = depth[n["right"]] = depth[k] + 1
    children = [(n["right"], n["left"]) if n["feature"] >= 0 else (k, k) for k, n in enumerate(nodes)]
    return (np.array([max(n["feature"], 0) for n in nodes]), np.array([n["split"] for n in nodes]),
            np.array(children).ravel(), np.array([d + _c(n["size"]) for d, n in zip(depth, nodes)]), max(depth))


def _score_partitions(forest, features: list[str], sample_size: int):
    def fn(batches):
        import numpy as np
        trees = forest.value
        norm = _c(sample_size)
        for pdf in batches:
            x = pdf[features].to_numpy(dtype="float64").ravel()
            first = np.arange(len(pdf)) * len(features)
            depth_sum = np.zeros(len(pdf))
            for feature, split, children, length, steps in trees:
                cur = np.zeros(len(pdf), dtype=np.int64)
                for _ in range(steps):
                    cur = children[2 * cur + (x[first + feature[cur]] < split[cur])]
                depth_sum += length[cur]
            score = np.power(2.0, -(depth_sum / len(trees)) / norm)
            yield pdf[["transaction_id"]].assign(score=score)
    return fn


def isolation_forest_scores(df: DataFrame, features: list[str], trees: int = 100, sample_size: int = 256,
                            contamination: float = 0.01, seed: int = 42) -> DataFrame:
    """Anomaly score in [0, 1] per row (higher is more unusual) and ``is_anomaly`` for about the top
    ``contamination`` share. Null features are scored as 0.

    Features and scores are each computed once and stored in a new work folder, as both are read more than once.
    """
    spark, out = df.sparkSession, work_dir(df.sparkSession, "isolation-forest")
    clean = df.select("transaction_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features])
    clean.write.parquet(f"{out}/features")
    clean = spark.read.parquet(f"{out}/features")
    n = clean.count()
    rate = min(1.0, 2.0 * sample_size / max(n, 1))
    # Each tree draws its own key-hash sample of about 2 x sample_size rows, then keeps sample_size.
    sampled = clean.select("*", F.explode(F.sequence(F.lit(1), F.lit(trees))).alias("tree")).where(
        unit_hash_below(F.concat_ws(":", "transaction_id", "tree"), seed, rate))
    sampled = sampled.withColumn("_key", F.col("transaction_id"))
    schema = "tree int, node long, feature long, split double, left long, right long, size long"
    nodes = sampled.groupBy("tree").applyInPandas(_fit_trees(features, sample_size, seed), schema)
    # The forest has at most trees x (2 x sample_size) nodes, whatever the table size.
    rows = nodes.collect()
    forest = [_walkable(sorted((r for r in rows if r["tree"] == k), key=lambda r: r["node"])) for k in sorted({r["tree"] for r in rows})]
    bc = spark.sparkContext.broadcast(forest)
    clean.mapInPandas(_score_partitions(bc, features, sample_size), "transaction_id string, score double").write.parquet(f"{out}/scores")
    scored = spark.read.parquet(f"{out}/scores")
    cut = scored.select(F.percentile_approx("score", 1 - contamination, 10000)).scalar()
    return scored.withColumn("is_anomaly", F.col("score") >= cut)
