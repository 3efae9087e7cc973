"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept.  All but the last return them with
their columns: documents of low quality go, then toxic ones, then all but one of each group of
near duplicates, then those that hold benchmark items.  The last packs the rest.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from fillsight.llm.decontamination import uncontaminated_documents
from fillsight.llm.near_duplicates import distinct_documents
from fillsight.llm.packing import packed_sequences
from fillsight.llm.quality import good_documents
from fillsight.llm.toxicity import clean_documents
from fillsight.session import work_folder


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return clean_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return distinct_documents(spark, docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return uncontaminated_documents(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs all stages; each result is written to the work folder and read by the next stage."""
    folder = f"{work_folder(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
