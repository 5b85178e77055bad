"""Input tables of the audit, stored as Parquet under one folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from certwatch.sources.store import CommitLog

ENDPOINTS = "endpoints"
HANDSHAKES = "handshakes"
OBSERVATIONS = "observations"
AUDIT_RESULTS = "audit_results"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """A pattern that a file stream can follow whether the table is one file or a folder of part files."""
    return table_path(data_dir, name).removesuffix("t") + "[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def table_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Path, length and modification time of a table's files, which are listed, not read."""
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(table_path(data_dir, name))
    return listed.selectExpr("path", "length", "unix_micros(modificationTime) AS modified")


def tables_version(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Changes when a file of these tables is added, removed or written again: a digest of paths, sizes and modification times."""
    files = [sorted(map(tuple, table_files(spark, data_dir, name).collect())) for name in names]
    return hashlib.sha1(repr(files).encode()).hexdigest()[:12]


def continued_run(spark: SparkSession, folder: str, data_dir: str, name: str) -> str:
    """The folder, under ``folder``, of the run over a table that only grows.

    As long as files are added, the run goes on. When a file that it has seen is gone or was written again, the
    table was replaced, and a new run starts in a folder of its own.
    """
    log, files = CommitLog(spark, f"{folder}/inputs"), table_files(spark, data_dir, name)
    entries = log.entries()
    run = None
    if entries:
        seen = spark.read.schema(files.schema).parquet(entries[-1].path)
        if seen.join(files, files.columns, "left_anti").isEmpty():
            run = entries[-1].tag
            if files.join(seen, files.columns, "left_anti").isEmpty():
                return run
    run = run or f"{folder}/run-{uuid.uuid4().hex}"
    path = log.new_data_path()
    files.write.parquet(path)
    log.append(path, "inputs", run)
    return run
