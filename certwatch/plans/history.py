"""Jobs that compare stored audit runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certwatch.config import RESULT_COLUMNS
from certwatch.operators import history, reconcile
from certwatch.plans.audit import job_folder
from certwatch.sources.store import SnapshotTable
from certwatch.sources.tables import AUDIT_RESULTS, ENDPOINTS, OBSERVATIONS, read_table


def run_summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.run_summary_history(read_table(spark, data_dir, AUDIT_RESULTS))


def new_findings_since_previous_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.new_findings(read_table(spark, data_dir, AUDIT_RESULTS))


def resolved_findings_since_previous_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.resolved_findings(read_table(spark, data_dir, AUDIT_RESULTS))


def findings_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.findings_by_owner(read_table(spark, data_dir, AUDIT_RESULTS), read_table(spark, data_dir, ENDPOINTS))


def remediation_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.remediation_times(read_table(spark, data_dir, AUDIT_RESULTS), read_table(spark, data_dir, ENDPOINTS))


def reconcile_run_with_probe_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.reconcile_latest_run(read_table(spark, data_dir, AUDIT_RESULTS), read_table(spark, data_dir, OBSERVATIONS))


def results_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside stored results that no audit run could have written.

    One write gives both parts: ``part=clean``, results as they were stored, and ``part=damaged``, those with ``problems`` to look into.
    """
    checked = reconcile.with_problems(read_table(spark, data_dir, AUDIT_RESULTS))
    part = F.when(F.size("problems") == 0, "clean").otherwise("damaged")
    table = SnapshotTable(spark, job_folder(spark, "results_quarantine", data_dir) + "/results")
    return table.write(checked.withColumn("part", part), partition_by=["part"]).select(*RESULT_COLUMNS, "problems")
