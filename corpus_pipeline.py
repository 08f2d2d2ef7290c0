"""From raw documents to sampled token ids, one stored stage after another.

Each stage takes the documents its predecessor kept. All but the last return them with
the same columns. ``run`` applies the stages to a table folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratocast.llm import decontamination, language, near_copies, repeated_passages, segmentation
from stratocast.plans.common import output_folder


#: Bytes of documents that a task hands to Python at once; a longer text goes alone.
BATCH_BYTES = "4m"


def in_small_batches(spark: SparkSession) -> None:
    """Bound what tasks hold of long documents, on both sides of the exchange with Python."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those unlike every labelled language."""
    in_small_batches(spark)
    models = language.train(docs)
    column = "language"
    while column in docs.columns:
        column += "_"
    found = language.identify(docs, models, column)
    return found.where(~found[column]["rejected"]).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    in_small_batches(spark)
    return near_copies.drop_near_copies(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of fifty words or more that an earlier document holds too."""
    in_small_batches(spark)
    return repeated_passages.remove_repeats(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    in_small_batches(spark)
    return decontamination.decontaminate(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Two sampled segmentations of every document that is left."""
    in_small_batches(spark)
    return segmentation.sample_segmentations(docs, segmentation.default_model())


STAGES = [
    ("language ID", known_languages),
    ("MinHash near-dedup", without_near_copies),
    ("substring dedup", without_repeated_passages),
    ("benchmark decontamination", without_benchmark),
    ("SentencePiece encoding and decoding", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is stored and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = output_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
