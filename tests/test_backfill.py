"""Runs rebuilt from a made-up probe log, against a plain look-up of each endpoint at each run."""

import random
from datetime import datetime, timedelta, timezone

from certwatch.config import OBSERVATION_SCHEMA
from certwatch.operators.backfill import RunSchedule, backfilled_runs, known_at_runs

FIRST = datetime(2024, 3, 1, 6, tzinfo=timezone.utc)


def test_each_run_sees_the_latest_observation_before_it(spark):
    pick, schedule = random.Random(4), RunSchedule(FIRST, 12, timedelta(hours=5))
    rows = []
    for host, probes in [("busy", 400), ("one", 1), (None, 5), ("late", 3)]:
        for _ in range(probes):
            minutes = pick.randrange(3300, 5000) if host == "late" else pick.randrange(-3000, 4000, 60)
            rows.append((host, 443, FIRST + timedelta(minutes=minutes), FIRST + timedelta(minutes=minutes + pick.randrange(2)), pick.choice([None, "a timed out", "refused"])))
    log = spark.createDataFrame(rows, "hostname string, port int, observed_at timestamp, received_at timestamp, error string")
    for field in OBSERVATION_SCHEMA:
        if field.name not in log.columns:
            log = log.selectExpr("*", f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}")
    found = {(r.hostname, r._run): (r.observed_at.timestamp(), r.error) for r in known_at_runs(log.repartition(4), schedule).collect()}
    expected = {}
    for run, time in enumerate(schedule.times()):
        for host, _, observed, received, error in sorted(rows, key=lambda r: (r[2], r[3], r[4] or "")):
            if observed <= time:
                expected[host, run] = (observed.timestamp(), error)
    assert found == expected

    results = backfilled_runs(log, schedule)
    assert results.count() == len(expected)
    assert {r.run_date for r in results.select("run_date").collect()} <= set(schedule.stamps())
    assert backfilled_runs(log.limit(0), schedule).count() == 0


def test_certificates_expire_between_probes(spark):
    """One good probe with a made-up certificate that ends on the third day."""
    name = [[("organizationName", "Made-up CA")]]
    row = ("a.example", 443, FIRST - timedelta(days=1), FIRST - timedelta(days=1), "Jan  1 00:00:00 2024 GMT", "Mar  3 12:00:00 2024 GMT", name, name, None)
    schema = "hostname string, port int, observed_at timestamp, received_at timestamp, not_before string, not_after string, issuer array<array<struct<key:string,value:string>>>, subject array<array<struct<key:string,value:string>>>, error string"
    found = backfilled_runs(spark.createDataFrame([row], schema), RunSchedule(FIRST, 4)).orderBy("run_date").collect()
    assert [(r.run_date[:10], r.days_to_expiry, r.cert_status) for r in found] == [
        ("2024-03-01", 2, "expiring soon"), ("2024-03-02", 1, "expiring soon"), ("2024-03-03", 0, "expiring soon"), ("2024-03-04", -1, "expired"),
    ]
