"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns what it keeps:

1. quality: documents that the compression classifier takes for bad are left out;
2. near duplicates: one document of each group stays;
3. secrets: credentials in texts are replaced by marks;
4. mix: documents are repeated so that domains, languages and sources come near their weights; none is left out;
5. packing: the texts are tokenised and packed into sequences of at most 4,096 tokens.

``run`` writes every stage's result as Parquet and gives it to the next one. Empty tables pass
through all stages; columns besides doc_id, text, lang, source and n_chars are carried along up to the
last one. Null texts count as empty ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import mixing, packing, quality_classifier, secret_scan, simhash
from riskloom.llm.tokenizer_files import tokenizer_path
from riskloom.session import work_dir
from riskloom.sources.readers import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents more likely good than bad, judged by a model fitted on the folder's labels."""
    labelled = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_classifier.fit_on_labels(spark, labelled, data_dir)
    return quality_classifier.score_quality(docs, model, "_score").where("_score >= 0.5").drop("_score")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest doc_id of every near-duplicate group."""
    return simhash.drop_near_duplicates(docs, work_dir(spark, "simhash"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets replaced by their kind in brackets."""
    masked = secret_scan.redact_secrets(secret_scan.find_secrets(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents at least once; groups below their weight are repeated, up to four times in all."""
    mixed = mixing.mix_sources(docs, mixing.document_levels(), mixing.word_count(), mixing.DOCUMENT_WEIGHTS,
                               work_dir(spark, "mixing"), most_epochs=4, keep_all=True)
    return mixed.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents with their sequence and offset."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), work_dir(spark, "packing"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder."""
    docs, out_dir = read_table(spark, data_dir, "documents"), work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{out_dir}/stage-{k + 1}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
