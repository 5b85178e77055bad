"""From raw documents to tokens: the cleaning steps in order, each written before the next reads it."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from certwatch.llm import contamination, near_duplicates, personal_data, quality, subwords
from certwatch.llm.staging import staged


#: Texts handed to Python at once. An executor shares its memory with several Python workers, and each batch is held on both sides.
BATCH_BYTES = "8m"


def in_small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Lets the session hand rows to Python in batches of ``BATCH_BYTES``."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        return stage(spark, docs, folder)

    return run


@in_small_batches
def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the documents that pass the standard quality policy."""
    return quality.keep_good(docs)


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document, that with the smallest id, of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each_group(docs)


@in_small_batches
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark table."""
    return contamination.remove_leaking(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


@in_small_batches
def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    return personal_data.mask_personal_data(docs)


@in_small_batches
def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, the token ``ids`` of the text, and ``decoded``, the bytes they stand for."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return subwords.decode_corpus(subwords.encode_corpus(docs, ranks), ranks)


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
