"""Command line: run the audit or its report and print the counts.

    python -m certwatch audit  DATA_DIR [--live] [--inventory TABLE] [--publish VIEW] [--threshold-days 30]
    python -m certwatch report DATA_DIR

``audit`` probes every endpoint of DATA_DIR/endpoints.parquet, or of the catalog
table given by ``--inventory``: with ``--live`` by TLS handshakes from the executors,
else from the recorded responses in DATA_DIR/handshakes.parquet. It stores
observations, results and the report sections under the session's
``spark.checkpoint.dir``, prints the summary and sections, and lets the catalog view
given by ``--publish`` show the new results. ``report`` does the same over the stored results in
DATA_DIR/audit_results.parquet, without probing.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from certwatch.config import DEFAULT_THRESHOLD_DAYS, AuditSettings
from certwatch.operators import findings, report
from certwatch.operators.pipeline import run_audit, write_report
from certwatch.operators.probe import RecordedResponses, scan_hosts
from certwatch.operators.tls import LiveTls
from certwatch.plans.audit import job_folder
from certwatch.sources.store import SnapshotTable
from certwatch.sources.tables import AUDIT_RESULTS, ENDPOINTS, HANDSHAKES, read_table


def main(argv: list[str] | None = None, connect=None) -> None:
    """Run one command. ``connect`` replaces the TLS connection of live probes, as in :class:`LiveTls`."""
    parser = argparse.ArgumentParser(prog="certwatch", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=["audit", "report"])
    parser.add_argument("data_dir")
    parser.add_argument("--threshold-days", type=int, default=DEFAULT_THRESHOLD_DAYS)
    parser.add_argument("--live", action="store_true", help="probe the endpoints over the network")
    parser.add_argument("--concurrency", type=int, default=16, help="handshakes in flight per task of a live probe")
    parser.add_argument("--inventory", metavar="TABLE", help="catalog table with hostname and port")
    parser.add_argument("--publish", metavar="VIEW", help="catalog view that shows the latest results")
    args = parser.parse_args(argv)

    # A batch job: it starts its own session without the web UI.
    spark = SparkSession.builder.appName("certwatch").config("spark.ui.enabled", "false").getOrCreate()
    if args.command == "audit":
        folder = job_folder(spark, "cli_audit", args.data_dir)
        inventory = spark.table(args.inventory) if args.inventory else read_table(spark, args.data_dir, ENDPOINTS)
        if args.live:
            transport = LiveTls(concurrency=args.concurrency, connect=connect)
        else:
            transport = RecordedResponses(read_table(spark, args.data_dir, HANDSHAKES))
        results = SnapshotTable(spark, folder + "/results")
        run = run_audit(
            scan_hosts(inventory), transport, AuditSettings(threshold_days=args.threshold_days),
            SnapshotTable(spark, folder + "/observations"), results,
        )
        if args.publish:
            results.publish(args.publish)
        write_report(run, SnapshotTable(spark, folder + "/report_sections"), SnapshotTable(spark, folder + "/findings"))
        summary, sections = run.summary, run.sections
        print(f"results stored under {folder}")
    else:
        latest = findings.latest_run(read_table(spark, args.data_dir, AUDIT_RESULTS))
        summary = report.summary(latest)
        sections = report.sections(summary)
    summary.show(truncate=False)
    sections.orderBy("section_order").show(truncate=False)


if __name__ == "__main__":
    main()
