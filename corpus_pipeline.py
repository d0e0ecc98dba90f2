"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the
stage before it kept; its result is written as Parquet and read again. All
stages but the last return the columns of the documents table. ``data_dir``
holds the documents and the labels that the two classifiers are fitted on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm import bagminhash, jobs, packing, resampling, suffixes, wordtokens
from obsflow.session import workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier chain doesn't find toxic."""
    toxic = jobs.toxicity_chain(spark, data_dir).probabilities(F.col("text"))[1]
    return docs.where(toxic < 0.5)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents resampled towards those labelled as good. Rows without a doc_id stay or go by its null value."""
    good = jobs.table(spark, data_dir, "labels").where("quality = 1")
    chosen = resampling.resample(docs, good).select(F.col("doc_id").alias("chosen")).distinct()
    return docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("chosen")), "left_semi")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies; repeated rows become one. Texts that share a doc_id stay or go singly."""
    near = bagminhash.near_documents(spark, docs).where("not kept").select("doc_id", "digest").distinct().toDF("near_id", "near_text")
    same = (F.col("doc_id") == F.col("near_id")) & (bagminhash.text_digest(F.col("text")) == F.col("near_text"))
    return docs.join(near, same, "left_anti").distinct()


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents without the passages that earlier ones hold; a document of which nothing remains goes."""
    cut = suffixes.remove_repeats(spark, docs, as_text=True)
    return (cut.withColumn("text", F.col("kept")).where("n_removed = 0 or trim(text) != ''")
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 ids, with the ids themselves."""
    return packing.pack(docs, wordtokens.tokenizer_path(), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = jobs.table(spark, data_dir, "documents")
    folder = workspace(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
