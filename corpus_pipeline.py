"""From raw documents to packed training sequences, in five stages.

Documents of poor quality go first, then near duplicates, then those that hold
benchmark questions; personal data is masked in the rest, and what is left is
packed. Each stage reads the table the one before it wrote, so a lost executor
never repeats more than its own stage. That table is complete when the next stage
begins, which then removes what the stage before it had stored for itself.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from exam_analytics.llm import (benchmark_templates, compression_bands, near_duplicates, packing,
                                personal_data)
from exam_analytics.llm.scratch import collected, remove, scratch_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_stored_before: list[str] = []


def stage(function: Stage) -> Stage:
    """Let a stage start with removing the tables of the one before it."""
    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        while _stored_before:
            remove(spark, _stored_before.pop())
        with collected() as folders:
            result = function(spark, docs, data_dir)
        _stored_before.extend(folders)
        return result
    return run_stage


@stage
def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents within the limits of repetition and compression."""
    return compression_bands.keep_good_documents(docs)


@stage
def keep_first_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles overlap by 80 % or more."""
    return near_duplicates.keep_one_per_group(docs)


@stage
def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without questions of ``benchmark.parquet``."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return benchmark_templates.remove_leaking_documents(docs, items)


@stage
def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return personal_data.redact_personal_data(docs)


@stage
def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 4,096 tokens."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_first_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` and return the packed pieces."""
    docs, before = spark.read.parquet(f"{data_dir}/documents.parquet"), None
    for name, function in STAGES:
        result = function(spark, docs, data_dir)
        path = scratch_folder(spark, name.replace(" ", "-"))
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
        if before:
            remove(spark, before)
        before = path
    return docs
