"""Turn a raw document table into packed training sequences, stage by stage.

Each stage takes the documents its predecessor kept and is written before the next
one begins, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pickwise.llm import decision_list, decontaminate, near_duplicates, packing, repeated_passages
from pickwise.llm.text import written

#: Words that a worker remembers while packing; its memory is shared with the stages before.
REMEMBERED_WORDS = 300_000


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves, or that the learned quality rules reject."""
    judged, counts, verdict = decision_list.judge_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return judged.where(~decision_list.base_failed(counts) & verdict).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near_duplicates.without_duplicates(docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds already."""
    return repeated_passages.without_repeats(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in sequences of 1024, one row per piece of a document."""
    return packing.pack_documents(docs, remembered_words=REMEMBERED_WORDS)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", distinct_passages),
    ("benchmark leaks", unseen_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
