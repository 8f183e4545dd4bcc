import os

from pyspark.sql import functions as F

from riskloom.llm.toxicity import fit_toxicity, score_toxicity, toxicity_scores_job
from riskloom.sources.readers import read_table
from tests.llm.rows import documents, no_documents


def test_accuracy_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scored = toxicity_scores_job(spark, folder).where("held_out").join(read_table(spark, folder, "labels"), "doc_id")
    right = {r["toxic"]: r["share"] for r in scored.groupBy("toxic").agg(
        F.avg((F.col("predicted") == F.col("toxic")).cast("int")).alias("share")).collect()}
    assert right[0] > 0.99 and right[1] > 0.85


def test_a_short_insult_anywhere_in_a_long_text_counts(spark):
    # Texts made up for the test: random words, and in half of them one in thirty is "zorp", an invented insult.
    words = "transform(sequence(1, {n}), k -> if({toxic} and k % 30 = 7, 'zorp', concat('w', char(97 + pmod(xxhash64(id, k), 26)), char(97 + pmod(xxhash64(k, id), 9)))))"
    def texts(n, first):
        return spark.range(first, first + 400).selectExpr(
            "id as doc_id", "cast(id % 2 as int) as toxic", f"concat_ws(' ', {words.format(n=n, toxic='id % 2 = 1')}) as text")

    known = texts(200, 0)
    model = fit_toxicity(known, known.select("doc_id", "toxic"))
    right = score_toxicity(texts(3000, 1000), model).select(((F.col("score") > 0.5) == (F.col("toxic") == 1)).alias("right"))
    assert right.where("right").count() == 400


def test_odd_rows_and_missing_classes(spark):
    docs = documents(spark)
    labels = spark.createDataFrame([(k, k % 2) for k in range(14)] + [(2, None), (99, 1)], "doc_id long, toxic int")
    for known in (labels, labels.where("toxic = 1"), labels.limit(0)):
        scored = score_toxicity(docs, fit_toxicity(docs, known), "mark")
        assert scored.columns == [*docs.columns, "mark"]
        assert scored.where("mark between 0 and 1").count() == docs.count()
    model = fit_toxicity(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(docs, model).collect()}
    assert scores[0] == scores[1] == scores[2]  # null, empty and blank texts
    assert score_toxicity(no_documents(spark), model).count() == 0
    assert fit_toxicity(no_documents(spark), labels).weights == (0.0, 0.0, 0.0)
