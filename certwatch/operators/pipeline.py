"""The audit run: probe, assess, stamp, store, re-read, keep the latest run, split.

Probing has side effects, so its output is stored before anything reads it: a
plan that filtered or fanned out the probe's DataFrame directly would run the
probe again on every action. The assessed results are then stored as the
results snapshot and read back, and every later step (latest run, buckets,
report) reads the stored table, so nothing is probed twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from certwatch.config import AuditSettings
from certwatch.operators import findings, report
from certwatch.operators.assess import assess
from certwatch.operators.probe import probe_endpoints
from certwatch.sources.store import SnapshotTable


@dataclass
class AuditRun:
    """Lazy views over the stored results of one run."""

    results: DataFrame
    expired: DataFrame
    expiring: DataFrame
    invalid: DataFrame
    summary: DataFrame
    sections: DataFrame
    report: DataFrame


def findings_of(stored: DataFrame) -> AuditRun:
    latest = findings.latest_run(stored)
    expired, expiring, invalid = findings.split_findings(latest)
    summary = report.summary(latest)
    return AuditRun(
        results=latest,
        expired=expired,
        expiring=expiring,
        invalid=invalid,
        summary=summary,
        sections=report.sections(summary),
        report=report.report_rows(latest),
    )


def store_and_split(results: DataFrame, results_table: SnapshotTable) -> AuditRun:
    """Overwrite the results table with ``results``, re-read it and split the findings."""
    stored = results_table.write(results)
    return findings_of(stored)


def run_audit(
    hosts: DataFrame,
    transport,
    settings: AuditSettings,
    observations_table: SnapshotTable,
    results_table: SnapshotTable,
) -> AuditRun:
    """Probe every inventory row once, then assess, store and split the findings."""
    probed = observations_table.write(probe_endpoints(hosts, transport))
    return store_and_split(assess(probed, settings), results_table)


def write_report(run: AuditRun, sections_table: SnapshotTable, findings_table: SnapshotTable) -> DataFrame:
    """Store the report: three sections with counts and empty-section lines, and the findings under them.

    Returns the stored findings.
    """
    sections_table.write(run.sections)
    return findings_table.write(run.report)
