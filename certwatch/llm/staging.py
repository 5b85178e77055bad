"""Intermediate results written once to the shared folder, so that lost executors cost no recomputation."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from certwatch.sources.store import work_root


def new_folder(spark, purpose: str) -> str:
    """A path of its own under the session's shared folder."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, written as Parquet and read back."""
    path = new_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
