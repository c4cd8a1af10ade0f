"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, and its result is
written as Parquet before the next stage reads it. All stages but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareline.llm.duplicates import drop_near_duplicates
from rareline.llm.lines import drop_common_lines
from rareline.llm.mixing import mix_documents
from rareline.llm.packing import pack_documents, tokenizer_path
from rareline.llm.quality import fit, score
from rareline.sources.storage import materialize
from rareline.sources.tables import load_table

#: Documents scoring lower are rejected; clean text scores far above it.
LEAST_QUALITY = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    weights = fit(load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "labels"))
    return score(docs, weights).where(F.col("score") >= LEAST_QUALITY).select(docs.columns)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes lines that ten or more documents share; lengths follow the text."""
    cleaned = drop_common_lines(docs, min_documents=10)
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return drop_near_duplicates(docs, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out and repeats documents so that sources reach their shares."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 2048."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality", keep_good_documents),
    ("lines", remove_common_lines),
    ("near_duplicates", keep_one_per_group),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
