"""Fixes, rollouts and damaged results on small made-up rows."""

from datetime import datetime, timedelta, timezone

from certwatch.config import RESULT_SCHEMA
from certwatch.operators.history import remediation_times
from certwatch.operators.reconcile import with_problems
from certwatch.operators.renewals import renewal_rollout

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def result(host, run_date, status="valid", **changes):
    sound = dict(hostname=host, port=443, is_valid=True, cert_issuer="CA", cert_subject=host, valid_from="2023-12-01", valid_to="2024-06-01",
                 days_to_expiry={"valid": 100, "expired": -1}[status], cert_status=status, issue_category="SSL_CERT_OK", error_message="", alert_type="NO_ALERT", run_date=run_date)
    return tuple((sound | changes).values())


def test_a_problem_lasts_to_the_next_good_run_that_holds_the_endpoint(spark):
    day = [f"2024-01-0{k} 06:00:00" for k in range(1, 8)]
    rows = [
        # Bad in two runs, missing in the third, fixed in the fourth; bad again at the end.
        result("a", day[0]), result("a", day[1], "expired"), result("a", day[2], "expired"), result("a", day[4]), result("a", day[6], "expired"),
        # A good copy in the same run doesn't make it good; a run without a time is left out.
        result("b", day[0], "expired"), result("b", day[0]), result("b", "2024-01-02"),
        result("c", day[0]),
    ]
    endpoints = spark.createDataFrame([("a", 443, "red"), ("a", 443, None), ("a", 443, "red"), ("c", 443, "blue")], "hostname string, port int, owner string")
    found = {tuple(r) for r in remediation_times(spark.createDataFrame(rows, RESULT_SCHEMA), endpoints).collect()}
    assert found == {("red", 1, 1, 3.0, day[6]), ("unowned", 1, 1, 3.0, day[6]), ("unlisted", 0, 1, None, day[0])}


def test_addresses_that_still_present_an_old_certificate(spark):
    probes = [("one", 0, "s1"), ("two", 0, "s1"), ("gone", 0, "s1"), ("one", 5, "s2"), ("two", 6, "s1"), (None, 7, "s2"), ("back", 6, "s2"), ("back", 8, "s1")]
    rows = [("h", 443, address, START + timedelta(days=day), serial, None) for address, day, serial in probes * 2]
    rows += [("single", 443, "one", START, "s9", None), ("single", 443, "one", START, "s8", "timed out")]
    log = spark.createDataFrame(rows, "hostname string, port int, peer_address string, observed_at timestamp, serial_number string, error string")
    issuer = "CAST(NULL AS array<array<struct<key:string,value:string>>>) AS issuer"
    found = {r.peer_address: r.state for r in renewal_rollout(log.selectExpr("*", issuer)).collect()}
    assert found == {"one": "renewed", "two": "old", "gone": "not seen since", None: "renewed", "back": "old"}


def test_columns_that_no_audit_could_have_written(spark):
    failed = dict(is_valid=False, cert_issuer="N/A", cert_subject="N/A", valid_from="N/A", valid_to="N/A", days_to_expiry=None, alert_type="INVALID_ALERT")
    unreachable = failed | dict(cert_status="invalid", issue_category="NETWORK_ERROR", error_message="timed out")
    cases = [
        (result("a", "r"), []),
        (result("a", "r", valid_from="2024-02-30", valid_to="2024-6-01"), ["valid_from", "valid_to"]),
        (result("a", "r", days_to_expiry=30), ["cert_status"]),
        (result("a", "r", days_to_expiry=None, alert_type=None), ["days_to_expiry", "alert_type"]),
        (result("a", "r", **unreachable), []),
        (result("a", "r", **unreachable | dict(cert_status="expired", issue_category="SSL_CERT_ERROR")), ["cert_status", "issue_category"]),
        (result("a", "r", **unreachable | dict(cert_status=None, error_message=None, cert_issuer="CA")), ["cert_issuer", "error_message"]),
    ]
    found = with_problems(spark.createDataFrame([row for row, _ in cases], RESULT_SCHEMA).coalesce(1)).collect()
    assert [r.problems for r in found] == [problems for _, problems in cases]
