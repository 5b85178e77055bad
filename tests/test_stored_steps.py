"""Jobs store what they promise: probe output, results, report sections, quarantine."""

from pyspark.sql import functions as F

from certwatch.plans import audit, inventory
from certwatch.sources.store import SnapshotTable
from certwatch.sources.tables import ENDPOINTS, read_table


def test_audit_run_stores_probe_results_and_sections(spark, sf0001):
    run = audit.certificate_audit(spark, sf0001)
    folder = audit.job_folder(spark, "certificate_audit_run", sf0001)
    endpoints = read_table(spark, sf0001, ENDPOINTS).count()
    assert SnapshotTable(spark, folder + "/observations").read().count() == endpoints
    assert SnapshotTable(spark, folder + "/results").read().count() == endpoints
    sections = SnapshotTable(spark, folder + "/report_sections").read().orderBy("section_order").collect()
    summary = run.summary.first()
    assert [s.row_count for s in sections] == [summary.expired, summary.expiring_soon, summary.invalid]
    assert run.results.where(F.col("run_date") != audit.AUDIT_RUN_DATE).count() == 0


def test_quarantine_stores_accepted_and_quarantined_rows_apart(spark, sf0001):
    tagged = inventory.inventory_quarantine(spark, sf0001)
    folder = audit.job_folder(spark, "inventory_quarantine", sf0001)
    path = SnapshotTable(spark, folder + "/inventory").latest_path()
    accepted = spark.read.parquet(f"{path}/status=accepted")
    quarantined = spark.read.parquet(f"{path}/status=quarantined")
    assert accepted.count() + quarantined.count() == read_table(spark, sf0001, ENDPOINTS).count()
    assert accepted.where(F.col("reason").isNotNull()).count() == 0
    assert quarantined.where(F.col("reason").isNull()).count() == 0
    assert tagged.where(F.col("status") == "accepted").count() == accepted.count()
