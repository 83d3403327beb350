"""Prepare a document table for language-model training, stage by stage.

Documents without a recognisable language go first, then exact and near copies
and documents that hold benchmark passages; what is left is mixed to the target
weights of its sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routelens.llm.contamination import drop_contaminated
from routelens.llm.exact_duplicates import drop_exact_duplicates
from routelens.llm.frames import written
from routelens.llm.language import drop_unidentified
from routelens.llm.mixing import take_mix
from routelens.llm.near_duplicates import drop_near_duplicates


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return drop_unidentified(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of nearly equal texts."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that benchmark passages do not spoil."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it, numbered by `copy` from 1."""
    return take_mix(docs)


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", deduplicate),
    ("near deduplication", deduplicate_nearly),
    ("benchmark decontamination", decontaminate),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
