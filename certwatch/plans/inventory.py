"""Jobs that check the endpoint inventory and its coverage by probing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from certwatch.operators import inventory
from certwatch.plans.audit import job_folder
from certwatch.sources.store import SnapshotTable
from certwatch.sources.tables import ENDPOINTS, OBSERVATIONS, read_table


def duplicate_inventory_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.duplicate_entries(read_table(spark, data_dir, ENDPOINTS))


def inventory_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every inventory row and store accepted and quarantined rows apart.

    One write partitioned by status gives the clean inventory
    (``status=accepted``) and the quarantine (``status=quarantined``, with its
    reason). The audit itself still probes every row.
    """
    endpoints = read_table(spark, data_dir, ENDPOINTS)
    tagged = inventory.quarantine(endpoints)
    table = SnapshotTable(spark, job_folder(spark, "inventory_quarantine", data_dir) + "/inventory")
    stored = table.write(tagged, partition_by=["status"])
    return stored.select(*tagged.columns)


def canonical_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and merge the hand-typed inventory into one list of endpoints; both parts are stored.

    ``endpoints`` holds the list that is returned, and ``rejected`` the entries that cannot be probed, unchanged, for their owners to correct.
    """
    endpoints = read_table(spark, data_dir, ENDPOINTS)
    repaired = inventory.repaired_entries(endpoints)
    folder = job_folder(spark, "canonical_inventory", data_dir)
    SnapshotTable(spark, f"{folder}/rejected").write(repaired.where("NOT _usable").select(*endpoints.columns))
    return SnapshotTable(spark, f"{folder}/endpoints").write(inventory.merged_entries(repaired))


def endpoints_never_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.never_observed(read_table(spark, data_dir, ENDPOINTS), read_table(spark, data_dir, OBSERVATIONS))


def unlisted_observed_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.unlisted_observed(read_table(spark, data_dir, ENDPOINTS), read_table(spark, data_dir, OBSERVATIONS))
