import pytest
from pyspark.sql import functions as F

from riskloom.llm.mixing import document_levels, leaf_budgets, mix_sources, share_out, whole_budget, word_count
from tests.llm.rows import documents, no_documents


def test_shares():
    assert share_out(90, {"a": 1, "b": 2}, {"a": 100, "b": 100}) == {"a": 30, "b": 60}
    assert share_out(90, {"a": 1, "b": 2, "c": 3}, {"a": 100, "b": 10, "c": 100}) == pytest.approx({"a": 20, "b": 10, "c": 60})
    assert share_out(50, {"a": 0, "b": 1}, {"a": 100, "b": 30}) == {"a": 20, "b": 30}


def test_siblings_fill_a_shortage_before_other_branches():
    supply = {("x", "p"): 10, ("x", "q"): 100, ("y", "p"): 100, ("y", "q"): 100}
    got = leaf_budgets(supply, {}, 160)
    assert got == {("x", "p"): 10, ("x", "q"): 70, ("y", "p"): 40, ("y", "q"): 40}
    short = leaf_budgets({**supply, ("x", "q"): 20}, {}, 160)
    assert short == {("x", "p"): 10, ("x", "q"): 20, ("y", "p"): 65, ("y", "q"): 65}


def test_whole_budget_is_the_smallest_that_leaves_nothing_out():
    tokens = {("x", "p"): 10, ("x", "q"): 100, ("y", "p"): 300, ("y", "q"): 7, ("z", "p"): 0}
    weights = {("x",): 2.0, ("y", "q"): 3.0}
    budget = whole_budget(tokens, weights, 4)
    most = {leaf: 4.0 * n for leaf, n in tokens.items()}
    assert all(got >= tokens[leaf] - 1e-6 for leaf, got in leaf_budgets(most, weights, budget).items())
    assert any(got < tokens[leaf] - 0.1 for leaf, got in leaf_budgets(most, weights, budget - 1).items())
    assert whole_budget({}, {}, 4) == 0


def test_all_documents_stay_and_small_groups_are_repeated(spark, tmp_path):
    rows = spark.range(1000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 700, "big").otherwise("small").alias("g"))
    got = mix_sources(rows, {"g": F.col("g")}, F.lit(3), {}, str(tmp_path / "a"), keep_all=True).cache()
    assert got.select("doc_id").distinct().count() == 1000
    assert {r["g"]: r["count"] for r in got.groupBy("g").count().collect()} == {"big": 700, "small": 700}


def test_epochs_and_budgets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("riskloom.llm.mixing.ROWS_PER_BUCKET", 50)  # several ranges in a leaf
    rows = spark.range(1000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 900, "big").otherwise("small").alias("g"),
                                    (1 + F.col("id") % 9).alias("n"), F.lit("mine").alias("epoch"))
    levels = {"g": F.col("g")}
    got = mix_sources(rows, levels, F.col("n"), {}, str(tmp_path / "a"), most_epochs=4, budget=3000).cache()
    tokens = {r["g"]: r["t"] for r in got.groupBy("g").agg(F.sum("n_tokens").alias("t")).collect()}
    assert all(1500 <= t < 1509 for t in tokens.values()), tokens
    small = got.where("g = 'small'").groupBy("epoch").count().orderBy("epoch").collect()
    assert [r["count"] for r in small][:-1] == [100] * (len(small) - 1)
    assert got.groupBy("doc_id", "epoch").count().where("count > 1").count() == 0
    again = mix_sources(rows.repartition(7), levels, F.col("n"), {}, str(tmp_path / "b"), most_epochs=4, budget=3000)
    assert again.exceptAll(got).count() == 0 == got.exceptAll(again).count()
    every = mix_sources(rows, levels, F.col("n"), {}, str(tmp_path / "c"), most_epochs=1)
    assert every.count() == 1000


def test_odd_documents(spark, tmp_path):
    docs = documents(spark)
    mixed = mix_sources(docs, document_levels(), word_count(), {}, str(tmp_path / "a"), budget_share=0.5, most_epochs=1)
    assert mixed.columns == [*docs.columns, "epoch", "n_tokens"]
    assert 0 < mixed.count() <= docs.count()
    assert mix_sources(no_documents(spark), document_levels(), word_count(), {}, str(tmp_path / "b")).count() == 0


def test_groups_without_tokens_come_once(spark, tmp_path):
    rows = spark.range(30).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 10, "empty").otherwise("full").alias("g"))
    got = mix_sources(rows, {"g": F.col("g")}, F.when(F.col("g") == "full", 2).otherwise(0), {}, str(tmp_path / "a"), most_epochs=4)
    assert {r["g"]: r["count"] for r in got.groupBy("g").count().collect()} == {"empty": 10, "full": 20}
