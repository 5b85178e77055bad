"""Latest run and finding buckets over a stored results table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from certwatch.config import RESULT_COLUMNS
from certwatch.functions.buckets import (
    is_expired_finding,
    is_expiring_finding,
    is_invalid_finding,
)


def lowercase_status(results: DataFrame) -> DataFrame:
    """Lowercase ``cert_status``; spaces and NULLs stay as they are."""
    return results.withColumn("cert_status", F.lower("cert_status"))


def latest_run_date(results: DataFrame) -> DataFrame:
    """One row: the greatest run stamp in the whole table (NULL when empty)."""
    return results.agg(F.max("run_date").alias("run_date"))


def latest_run(results: DataFrame) -> DataFrame:
    """Every row of the latest run; the maximum is global, not per endpoint.

    The maximum is a scalar subquery: Spark computes it once with a partial and
    final aggregate over the run_date column alone, then filters the rows.
    """
    newest = results.select(F.max("run_date")).scalar()
    return results.where(F.col("run_date") == newest).select(*results.columns)


def expired(results: DataFrame) -> DataFrame:
    return lowercase_status(results).where(is_expired_finding())


def expiring(results: DataFrame) -> DataFrame:
    return lowercase_status(results).where(is_expiring_finding())


def invalid(results: DataFrame) -> DataFrame:
    return lowercase_status(results).where(is_invalid_finding())


def split_findings(results: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The expired, expiring and invalid buckets, as lazy DataFrames."""
    return expired(results), expiring(results), invalid(results)


def findings_long(results: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (result row, bucket it is in), with the bucket name in ``bucket``."""
    tags = F.filter(
        F.array(
            F.when(is_expired_finding(), F.lit("expired")),
            F.when(is_expiring_finding(), F.lit("expiring")),
            F.when(is_invalid_finding(), F.lit("invalid")),
        ),
        lambda t: t.isNotNull(),
    )
    keep = columns if columns is not None else RESULT_COLUMNS
    return results.select(*keep, F.explode(tags).alias("bucket"))
