"""Logistic models of many folds fitted together."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskloom.plans import models as mp


@pytest.fixture(scope="module")
def rows(spark):
    draw = random.Random(7)
    made = []
    for k in range(600):
        a, b = draw.gauss(0, 1), draw.gauss(1, 3)
        label = float(a - b / 3 + draw.gauss(0, 1) > 0.5)
        made.append((k, a, b, 0.0, label, 3.0 if label else 1.0, k % 3, k % 2))
    return spark.createDataFrame(made, "id int, a double, b double, flat double, label double, weight double, outer int, inner int").cache()


def test_nested_cv_shares_passes_between_folds(spark):
    """One pass over the table serves all folds, so their number does not multiply the jobs."""
    draw = random.Random(3)
    made = [(f"t{k}", f"a{k % 90}", int(draw.random() < 0.3), "train") for k in range(900)]
    table = spark.createDataFrame(made, "transaction_id string, account_id string, is_fraud int, split string").select(
        "*", *[(F.col("is_fraud") * i + F.rand(i)).alias(c) for i, c in enumerate(mp.FRAUD_FEATURES)])
    spark.sparkContext.setJobGroup("nested", "folds")
    found = mp.nested_cv(table).collect()
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("nested")
    spark.sparkContext.setJobGroup("", "")
    assert len(jobs) < 150
    assert sum(r["outer_rows"] for r in found) == 900 and all(r["outer_ap"] > 0.9 for r in found)
