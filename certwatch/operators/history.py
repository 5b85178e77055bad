"""Comparisons across stored runs of the results table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from certwatch.functions.buckets import (
    is_expired_finding,
    is_expiring_finding,
    is_invalid_finding,
)
from certwatch.functions.validity import run_time
from certwatch.operators.findings import findings_long, latest_run
from certwatch.operators.keys import ENDPOINT, endpoint_key

UNOWNED = "unowned"
UNLISTED = "unlisted"


def run_summary_history(results: DataFrame) -> DataFrame:
    """Per run: its size and its expired, expiring soon and invalid counts."""
    return results.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_expired_finding()).alias("expired"),
        F.count_if(is_expiring_finding()).alias("expiring_soon"),
        F.count_if(is_invalid_finding()).alias("invalid"),
    )


def _run_findings(results: DataFrame, run_date) -> DataFrame:
    rows = results.where(F.col("run_date") == run_date)
    tagged = findings_long(rows, ["hostname", "port", "cert_status", "issue_category"])
    return tagged.select(endpoint_key().alias(ENDPOINT), "bucket").distinct()


def _latest_and_previous(results: DataFrame):
    latest = results.select(F.max("run_date")).scalar()
    previous = results.where(F.col("run_date") < latest).select(F.max("run_date")).scalar()
    return latest, previous


def _finding_rows(df: DataFrame) -> DataFrame:
    return df.select(F.col(f"{ENDPOINT}.hostname").alias("hostname"), F.col(f"{ENDPOINT}.port").alias("port"), "bucket")


def new_findings(results: DataFrame) -> DataFrame:
    """Findings of the latest run that the previous run did not have."""
    latest, previous = _latest_and_previous(results)
    now, before = _run_findings(results, latest), _run_findings(results, previous)
    return _finding_rows(now.join(before, [ENDPOINT, "bucket"], "left_anti"))


def resolved_findings(results: DataFrame) -> DataFrame:
    """Findings of the previous run that are gone in the latest run."""
    latest, previous = _latest_and_previous(results)
    now, before = _run_findings(results, latest), _run_findings(results, previous)
    return _finding_rows(before.join(now, [ENDPOINT, "bucket"], "left_anti"))


def routed_to_owners(rows: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Rows keyed by endpoint, once for each distinct ``owner`` that the inventory lists for it."""
    owners = endpoints.select(
        endpoint_key().alias(ENDPOINT), F.coalesce(F.col("owner"), F.lit(UNOWNED)).alias("owner")
    ).distinct()
    return rows.join(owners, ENDPOINT, "left").withColumn("owner", F.coalesce(F.col("owner"), F.lit(UNLISTED)))


def findings_by_owner(results: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Latest-run bucket counts per inventory owner; a row shared by owners counts for each."""
    latest = latest_run(results).select(
        endpoint_key().alias(ENDPOINT),
        is_expired_finding().alias("_expired"),
        is_expiring_finding().alias("_expiring"),
        is_invalid_finding().alias("_invalid"),
    ).where("_expired OR _expiring OR _invalid")
    counts = routed_to_owners(latest, endpoints).groupBy("owner").agg(
        F.count_if("_expired").alias("expired"),
        F.count_if("_expiring").alias("expiring_soon"),
        F.count_if("_invalid").alias("invalid"),
    )
    return counts.where((F.col("expired") + F.col("expiring_soon") + F.col("invalid")) > 0)


def remediation_times(results: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Per owner: problems fixed and still open over all stored runs, the mean days to a fix, and the oldest open one's run.

    A problem lasts from the first run in which an endpoint has a finding to the next run that holds it without one.
    Only the runs in which an endpoint turns bad or good are looked at in order.
    """
    bad = is_expired_finding() | is_expiring_finding() | is_invalid_finding()
    timed = results.select(endpoint_key().alias(ENDPOINT), "run_date", run_time("run_date").alias("_at"), bad.alias("_bad"))
    runs = timed.where("_at IS NOT NULL").groupBy(ENDPOINT, "run_date", "_at").agg(F.max("_bad").alias("_bad"))
    in_order = Window.partitionBy(ENDPOINT).orderBy("_at")
    turns = runs.withColumn("_before", F.lag("_bad", 1, False).over(in_order)).where("_bad <> _before")
    problems = turns.withColumn("_fixed_at", F.lead("_at").over(in_order)).where("_bad")
    seconds = F.unix_seconds("_fixed_at") - F.unix_seconds("_at")
    return routed_to_owners(problems, endpoints).groupBy("owner").agg(
        F.count("_fixed_at").alias("fixed"),
        F.count_if(F.col("_fixed_at").isNull()).alias("open"),
        (F.avg(seconds) / 86_400).alias("mean_days_to_fix"),
        F.min(F.when(F.col("_fixed_at").isNull(), F.col("run_date"))).alias("oldest_open"),
    )
