"""The probe log as a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def probe_log_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``path``, a folder or a pattern of names.

    New files are picked up in arrival order; ``files_per_batch`` bounds each
    micro-batch.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
