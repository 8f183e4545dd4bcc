import os

import corpus_pipeline
from riskloom.sources.readers import read_table
from tests.llm.rows import documents, no_documents


def test_stages_keep_the_columns_and_the_mix_keeps_every_document(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = read_table(spark, folder, "documents")
    before, columns = docs.count(), docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        distinct = docs.select("doc_id").distinct().count()
        assert docs.columns == columns and 0 < distinct <= before
        assert distinct == before if name == "mix" else distinct == docs.count()
        before = distinct
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == before


def test_odd_and_empty_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for docs in (documents(spark), no_documents(spark)):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, docs, folder).collect()
