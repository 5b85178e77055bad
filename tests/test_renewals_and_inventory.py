"""Renewal forecasts with rollbacks, and repaired inventory names."""

from datetime import datetime, timedelta, timezone

from certwatch.operators.inventory import merged_entries, repaired_entries
from certwatch.operators.probe_log import renewal_forecast
from certwatch.plans import inventory
from certwatch.plans.audit import job_folder
from certwatch.sources.store import SnapshotTable

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def test_rolled_back_renewals_do_not_count(spark):
    """Made-up probes: (endpoint, day probed, day of expiry)."""
    probes = [
        ("steady", 0, 40), ("steady", 35, 130), ("steady", 60, 130),
        # Renewed on day 10, rolled back months of hourly buckets later, then renewed for good.
        ("back", 0, 40), ("back", 10, 130), ("back", 11, 130), ("back", 100, 40), ("back", 101, 190),
        # A later renewal to less than the first new certificate, but beyond the old one, undoes the second step only.
        ("partly", 0, 40), ("partly", 30, 90), ("partly", 70, 200), ("partly", 80, 80), ("never", 0, 50), ("never", 9, 50),
    ]
    rows = [(host, 443, START + timedelta(days=day), START + timedelta(days=day), f"{START:%b} 01 00:00:00 2023 GMT", f"{START + timedelta(days=end):%b %d %H:%M:%S %Y} GMT", None) for host, day, end in probes]
    rows += [("steady", 443, START + timedelta(days=61), START, None, None, "timed out"), *rows[:3]]
    log = spark.createDataFrame(rows, "hostname string, port int, observed_at timestamp, received_at timestamp, not_before string, not_after string, error string")
    found = {r.hostname: (r.renewals, r.usual_days_left, r.days_left, r.days_to_renewal, r.overdue) for r in renewal_forecast(log, START + timedelta(days=127)).collect()}
    assert found == {"steady": (1, 5, 3, -2, True), "back": (1, -61, 63, 124, False), "partly": (1, 10, -47, -57, True)}


def plain_repair(name, port):
    """One repair at a time until nothing changes."""
    while name is not None:
        old = name
        name = "".join(c.lower() if "A" <= c <= "Z" else c for c in name).strip(" \t\n\r").removeprefix("https://").removesuffix(".")
        if port is not None and name.count(":") == 1:
            name = name.removesuffix(f":{port}")
        if name == old:
            return name
    return None


def test_names_are_repaired_until_nothing_changes(spark):
    parts = ["https://", " ", "\t\r\n", ".", ":443", ":8443", "Host.Example", "ÄB", "_x", "", "::1", "https:", ":"]
    names = [None, *{a + b + c + d for a in parts for b in parts for c in parts for d in (" . ", ".:443.", ":443", "")}]
    rows = [(name, port, owner) for name in names for port, owner in [(443, "b"), (443, None), (0, "x"), (None, "y")]]
    entries = repaired_entries(spark.createDataFrame(rows, "hostname string, port int, owner string").selectExpr("*", "timestamp_seconds(0) AS added_at"))
    for r in entries.where("port = 443 OR port IS NULL").collect():
        assert r._name == plain_repair(r.hostname, r.port), r
    usable = [plain_repair(name, 443) for name in names if plain_repair(name, 443)]
    merged = merged_entries(entries).collect()
    assert {r.hostname: (r.listings, r.owners) for r in merged} == {name: (2 * usable.count(name), ["b"]) for name in usable}
    assert len(merged) == len(set(usable))


def test_rejected_entries_are_stored_unchanged(spark, odd):
    listed = inventory.canonical_inventory(spark, odd)
    rejected = SnapshotTable(spark, job_folder(spark, "canonical_inventory", odd) + "/rejected").read()
    endpoints = spark.read.parquet(f"{odd}/endpoints.parquet")
    assert rejected.columns == endpoints.columns and rejected.subtract(endpoints).count() == 0
    assert listed.selectExpr("sum(listings)").first()[0] + rejected.count() == endpoints.count()
