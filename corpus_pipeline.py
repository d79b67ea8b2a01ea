"""Prepare a training corpus: from the raw documents to the mix that a model reads.

``STAGES`` lists what happens, in order. Each stage is written as Parquet before the next
one reads it, so a lost executor costs part of one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm.credentials import mask_secrets
from fundscope.llm.decontamination import decontaminate
from fundscope.llm.language import keep_known_language
from fundscope.llm.mixing import mix_documents
from fundscope.llm.near_duplicates import drop_near_duplicates
from fundscope.session import checkpoint_dir, read_table


def language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents without recognisable language."""
    return keep_known_language(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of exact and near copies."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item of five words or more."""
    return decontaminate(docs, read_table(spark, base, "benchmark"), min_words=5)


def secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Mask credentials; every document stays."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take documents once, repeatedly or not at all, so that sources reach their weights."""
    return mix_documents(docs)


STAGES = [("language", language), ("near duplicates", near_duplicates),
          ("benchmark decontamination", decontamination), ("secrets", secrets),
          ("source mix", mix)]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; return the mixed corpus.

    The stages' outputs go to a new folder in the session's checkpoint folder.
    """
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, base, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
