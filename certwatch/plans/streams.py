"""Streaming jobs over the probe log, and the batch-by-batch state merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from certwatch.operators.state import assessed_state_rows, batch_ids, in_batch, state_table
from certwatch.plans.audit import job_folder
from certwatch.sources.tables import OBSERVATIONS, continued_run, read_table, stream_path, tables_version
from certwatch.streaming import jobs
from certwatch.streaming.source import probe_log_stream

# Width of the arrival batches merged one after another into the state table.
STATE_BATCH_SECONDS = 30 * 86400


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return probe_log_stream(spark, stream_path(data_dir, OBSERVATIONS))


def _target(spark: SparkSession, job: str, data_dir: str) -> jobs.StreamTarget:
    folder = continued_run(spark, job_folder(spark, job, data_dir), data_dir, OBSERVATIONS)
    return jobs.StreamTarget(checkpoint=f"{folder}/checkpoint", output=f"{folder}/output")


def upsert_endpoint_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the probe log into the endpoint state table, one arrival batch at a time.

    Batches are merged once for each version of the log, so a job that was stopped goes on with the rest.
    """
    observations = read_table(spark, data_dir, OBSERVATIONS)
    version = tables_version(spark, data_dir, OBSERVATIONS)
    table = state_table(spark, f"{job_folder(spark, 'upsert_endpoint_state', data_dir)}-{version}/state")
    for batch in batch_ids(observations, STATE_BATCH_SECONDS):
        table.merge(assessed_state_rows(in_batch(observations, batch, STATE_BATCH_SECONDS)), f"arrivals-{batch}")
    return table.read() if table.exists() else assessed_state_rows(observations)


def streaming_endpoint_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.endpoint_status(spark, _stream(spark, data_dir), _target(spark, "streaming_endpoint_status", data_dir))


def streaming_expiry_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.expiry_alerts(spark, _stream(spark, data_dir), _target(spark, "streaming_expiry_alerts", data_dir))


def streaming_hourly_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.hourly_failure_counts(
        spark, _stream(spark, data_dir), _target(spark, "streaming_hourly_failure_counts", data_dir)
    )


def streaming_dedupe_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.dedupe(spark, _stream(spark, data_dir), _target(spark, "streaming_dedupe_observations", data_dir))
