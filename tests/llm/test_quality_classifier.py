import os

from pyspark.sql import functions as F

from riskloom.llm.quality_classifier import fit_quality, quality_scores_job, score_quality
from riskloom.sources.readers import read_table
from tests.llm.rows import documents, no_documents


def test_accuracy_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scored = quality_scores_job(spark, folder).where("held_out").join(read_table(spark, folder, "labels"), "doc_id")
    right = scored.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("share"),
                                          F.avg("score").alias("score")).collect()
    by = {r["quality"]: r for r in right}
    assert by[1]["share"] > 0.98 and by[0]["share"] > 0.9
    assert by[1]["score"] > 0.9 and by[0]["score"] < 0.2


def test_odd_rows_and_missing_classes(spark):
    docs = documents(spark)
    labels = spark.createDataFrame([(k, k % 2) for k in range(14)] + [(2, None), (99, 1)], "doc_id long, quality int")
    for known in (labels, labels.where("quality = 1"), labels.limit(0)):
        scored = score_quality(docs, fit_quality(docs, known), "mark")
        assert scored.columns == [*docs.columns, "mark"]
        assert scored.where("mark between 0 and 1").count() == docs.count()
    model = fit_quality(docs, labels)
    assert score_quality(no_documents(spark), model).count() == 0
    assert fit_quality(no_documents(spark), labels).slope == 0
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, model).collect()}
    assert scores[0] == scores[1]  # a null text is an empty one


def test_scores_do_not_depend_on_the_share_of_texts_drawn(spark):
    # Labels that say nothing about the texts: every score should be near the share of good ones, 6 in 7.
    docs = spark.range(2800).selectExpr("id as doc_id", "concat_ws(' ', transform(sequence(1, 20), k -> hex(xxhash64(id, k)))) as text")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 7 > 0 as int) as quality")
    for texts_per_class in (2000, 200):
        scored = score_quality(docs, fit_quality(docs, labels, texts_per_class))
        assert abs(scored.agg(F.avg("score")).first()[0] - 6 / 7) < 0.05, texts_per_class
