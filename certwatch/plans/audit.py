"""Audit jobs: probing, assessing, storing results and reporting over them."""

from __future__ import annotations

import hashlib
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from certwatch.config import RESULT_COLUMNS, AuditSettings, utc
from certwatch.operators import findings, report
from certwatch.operators import probe as probing
from certwatch.operators.assess import assess
from certwatch.operators.backfill import RunSchedule, backfilled_runs
from certwatch.operators.keys import ENDPOINT, with_endpoint
from certwatch.operators.pipeline import AuditRun, findings_of, run_audit, store_and_split, write_report
from certwatch.operators.sequence import latest_per_key
from certwatch.sources.catalog import point_table, replace_table
from certwatch.sources.store import RunHistory, SnapshotTable, work_root
from certwatch.streaming.resumable_probe import ResumableProbe
from certwatch.sources.tables import AUDIT_RESULTS, ENDPOINTS, HANDSHAKES, OBSERVATIONS, read_table, stream_path, table_path, tables_version

# The audit's fixed clock and run stamp for runs over recorded data.
AUDIT_CLOCK = utc(2024, 2, 1, 12, 0, 0)
AUDIT_RUN_DATE = "2024-02-01 12:00:00"
# Ninety daily runs, the last at the audit's clock.
DAILY_RUNS = RunSchedule(AUDIT_CLOCK - timedelta(days=89), count=90)

# Catalog tables that hold the inventory and the latest results.
INVENTORY_TABLE = "ssl_hosts_input"
RESULTS_TABLE = "ssl_hosts_final_results"


def job_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """A stable folder for a job's tables, under the shared checkpoint folder."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/certwatch/{job}/{digest}"


def _transport(spark: SparkSession, data_dir: str) -> probing.RecordedResponses:
    return probing.RecordedResponses(read_table(spark, data_dir, HANDSHAKES))


def scan_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return probing.scan_hosts(read_table(spark, data_dir, ENDPOINTS))


def probe_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe every inventory row from recorded responses; the output is stored, then read."""
    hosts = probing.scan_hosts(read_table(spark, data_dir, ENDPOINTS))
    observed = probing.probe_endpoints(hosts, _transport(spark, data_dir))
    table = SnapshotTable(spark, job_folder(spark, "probe_endpoints", data_dir) + "/observations")
    return table.write(observed)


def resume_probe_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe every inventory row in slices that survive a stop; a finished run is reused until the inventory or the responses change."""
    version = tables_version(spark, data_dir, ENDPOINTS, HANDSHAKES)
    run = ResumableProbe(spark, f"{job_folder(spark, 'resume_probe_after_stop', data_dir)}-{version}")
    return run.run(stream_path(data_dir, ENDPOINTS), _transport(spark, data_dir))


def probe_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    hosts = probing.scan_hosts(read_table(spark, data_dir, ENDPOINTS))
    return probing.probe_retry(hosts, _transport(spark, data_dir))


def write_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all of audit_results as the results table and return what was stored."""
    table = SnapshotTable(spark, job_folder(spark, "write_snapshot", data_dir) + "/results")
    return table.write(read_table(spark, data_dir, AUDIT_RESULTS).select(*RESULT_COLUMNS))


def read_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored results table as it is."""
    return read_table(spark, data_dir, AUDIT_RESULTS).select(*RESULT_COLUMNS)


def assess_probe_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every probe observation as a 13-column result, judged at its own observed_at."""
    settings = AuditSettings(run_date=AUDIT_RUN_DATE)
    return assess(read_table(spark, data_dir, OBSERVATIONS), settings)


def certificate_audit(spark: SparkSession, data_dir: str, *, write_report_tables: bool = True) -> AuditRun:
    """The audit run over recorded responses, with its stored report."""
    folder = job_folder(spark, "certificate_audit_run", data_dir)
    settings = AuditSettings(clock=AUDIT_CLOCK, run_date=AUDIT_RUN_DATE)
    run = run_audit(
        probing.scan_hosts(read_table(spark, data_dir, ENDPOINTS)),
        _transport(spark, data_dir),
        settings,
        SnapshotTable(spark, folder + "/observations"),
        SnapshotTable(spark, folder + "/results"),
    )
    if write_report_tables:
        write_report(run, SnapshotTable(spark, folder + "/report_sections"), SnapshotTable(spark, folder + "/findings"))
    return run


def certificate_audit_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return certificate_audit(spark, data_dir).results


def audit_from_probe_log(spark: SparkSession, data_dir: str) -> AuditRun:
    """Assess each endpoint's latest observation as a run, without probing."""
    folder = job_folder(spark, "audit_run_from_probe_log", data_dir)
    latest = latest_per_key(
        with_endpoint(read_table(spark, data_dir, OBSERVATIONS)), ENDPOINT, ["observed_at", "received_at"]
    )
    results = assess(latest, AuditSettings(run_date=AUDIT_RUN_DATE))
    run = store_and_split(results, SnapshotTable(spark, folder + "/results"))
    write_report(run, SnapshotTable(spark, folder + "/report_sections"), SnapshotTable(spark, folder + "/findings"))
    return run


def audit_run_from_probe_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_from_probe_log(spark, data_dir).results


def append_run_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add this run to the results history; re-running replaces the run as a whole.

    The history starts from the stored results; when those are replaced, it starts anew.
    """
    folder = f"{job_folder(spark, 'append_run_to_history', data_dir)}-{tables_version(spark, data_dir, AUDIT_RESULTS)}"
    history = RunHistory(spark, folder + "/history")
    if not history.exists():
        seed = read_table(spark, data_dir, AUDIT_RESULTS).select(*RESULT_COLUMNS)
        runs = [r.run_date for r in seed.select("run_date").distinct().collect()]
        history.add_runs(seed, runs)
    run = certificate_audit(spark, data_dir, write_report_tables=False)
    history.add_runs(run.results, [AUDIT_RUN_DATE])
    return history.read()


def backfill_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the results of the last 90 daily runs from the probe log, as one results history."""
    history = RunHistory(spark, job_folder(spark, "backfill_daily_runs", data_dir) + "/history")
    history.add_runs(backfilled_runs(read_table(spark, data_dir, OBSERVATIONS), DAILY_RUNS), DAILY_RUNS.stamps())
    return history.read()


def catalog_audit_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit between named tables: the inventory is read from one, and the results replace another as a whole."""
    inventory = table_path(data_dir, ENDPOINTS)
    point_table(spark, INVENTORY_TABLE, inventory, spark.read.parquet(inventory).schema)
    folder = job_folder(spark, "catalog_audit_run", data_dir)
    observed = SnapshotTable(spark, folder + "/observations").write(
        probing.probe_endpoints(probing.scan_hosts(spark.table(INVENTORY_TABLE)), _transport(spark, data_dir))
    )
    results = assess(observed, AuditSettings(clock=AUDIT_CLOCK, run_date=AUDIT_RUN_DATE))
    return replace_table(RESULTS_TABLE, results, folder)


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return findings.latest_run(read_table(spark, data_dir, AUDIT_RESULTS))


def audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the report of the latest run: its sections with their counts, and every finding under its section.

    Returns the stored findings.
    """
    folder = job_folder(spark, "audit_report", data_dir)
    run = findings_of(read_table(spark, data_dir, AUDIT_RESULTS))
    return write_report(run, SnapshotTable(spark, folder + "/report_sections"), SnapshotTable(spark, folder + "/findings"))


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.summary(_latest(spark, data_dir))


def report_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.sections(report.summary(_latest(spark, data_dir)))


def report_expired(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.expired_table(_latest(spark, data_dir))


def report_expiring(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.expiring_table(_latest(spark, data_dir))


def report_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.invalid_table(_latest(spark, data_dir))

