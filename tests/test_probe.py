"""Probe semantics with recorded responses and with the live transport (faked connect)."""

from datetime import datetime, timezone

from certwatch.operators.probe import NO_RESPONSE, RecordedResponses, probe_endpoints, probe_retry
from certwatch.operators.tls import LiveTls, probe_one

HS_SCHEMA = (
    "hostname string, port int, attempt int, responded_at timestamp, not_before string, not_after string, "
    "issuer array<array<struct<key:string,value:string>>>, subject array<array<struct<key:string,value:string>>>, "
    "error string"
)
# Recorded responses and certificates below are made up for the test.
T0 = datetime(2024, 2, 1, 11, 0, tzinfo=timezone.utc)
T1 = datetime(2024, 2, 1, 11, 1, tzinfo=timezone.utc)
ISSUER = [[{"key": "organizationName", "value": "Made-up CA"}]]


def _ok(host, port, attempt, at, not_after="Jun  5 01:02:03 2025 GMT"):
    return (host, port, attempt, at, "Jun  5 01:02:03 2024 GMT", not_after, ISSUER,
            [[{"key": "commonName", "value": host}]], None)


def _fail(host, port, attempt, at, error):
    return (host, port, attempt, at, None, None, None, None, error)


def test_recorded_attempts(spark):
    handshakes = spark.createDataFrame(
        [
            _ok("first.example", 443, 1, T0),
            _fail("second.example", 443, 1, T0, "timed out"),
            _ok("second.example", 443, 2, T1),
            _fail("both.example", 443, 1, T0, "refused one"),
            _fail("both.example", 443, 2, T1, "refused two"),
            _fail("both.example", 443, 2, T1, "refused two"),  # an exact copy counts once
            _fail("empty.example", 443, 1, T0, ""),
            _fail("empty.example", 443, 2, T1, ""),
            _ok(None, 443, 1, T0, "junk"),
            _ok("later.example", 443, 2, T1),
        ],
        HS_SCHEMA,
    )
    hosts = spark.createDataFrame(
        [("first.example", 443), ("first.example", 443), ("second.example", 443), ("both.example", 443),
         ("empty.example", 443), (None, 443), ("later.example", 443), ("never.example", 443),
         ("first.example", None)],
        "hostname string, port int",
    )
    transport = RecordedResponses(handshakes)
    got = probe_endpoints(hosts, transport).collect()
    assert len(got) == 9
    by = {}
    for r in got:
        by.setdefault((r.hostname, r.port), []).append(r)
    assert [(r.attempts, r.error) for r in by[("first.example", 443)]] == [(1, None), (1, None)]
    second = by[("second.example", 443)][0]
    assert (second.attempts, second.error, second.observed_at.timestamp()) == (2, None, T1.timestamp())
    assert (by[("both.example", 443)][0].attempts, by[("both.example", 443)][0].error) == (2, "refused two")
    assert by[("empty.example", 443)][0].error == ""
    null_host = by[(None, 443)][0]
    assert (null_host.attempts, null_host.not_after, null_host.error) == (1, "junk", None)
    later = by[("later.example", 443)][0]
    assert (later.attempts, later.error, later.not_after) == (2, None, "Jun  5 01:02:03 2025 GMT")
    never = by[("never.example", 443)][0]
    assert (never.attempts, never.error, never.observed_at) == (2, NO_RESPONSE, None)
    assert by[("first.example", None)][0].error == NO_RESPONSE

    retry = {(r.hostname, r.port): r for r in probe_retry(hosts, transport).collect()}
    assert retry[("first.example", 443)].first_error is None
    assert (retry[("second.example", 443)].first_error, retry[("second.example", 443)].error) == ("timed out", None)
    assert (retry[("both.example", 443)].first_error, retry[("both.example", 443)].error) == ("refused one", "refused two")
    assert retry[("later.example", 443)].first_error == NO_RESPONSE
    for r in retry.values():
        assert (r.attempts == 1) == (r.first_error is None)
        assert r.error is None or r.attempts == 2


def _fake_connect(script):
    """A made-up network: per (host, port), a list of outcomes, one per attempt."""
    calls = {}

    def connect(hostname, port, timeout):
        n = calls.get((hostname, port), 0)
        calls[(hostname, port)] = n + 1
        outcome = script[(hostname, port)][n]
        if isinstance(outcome, Exception):
            raise outcome
        return outcome, "192.0.2.10"

    return connect


CERT = {
    "notBefore": "Jun  5 01:02:03 2024 GMT",
    "notAfter": "Jun  5 01:02:03 2025 GMT",
    "issuer": ((("countryName", "US"),), (("organizationName", "Made-up CA"),)),
    "subject": ((("commonName", "a.example"),),),
}


def test_probe_one_retries_and_keeps_the_last_error():
    script = {
        ("a.example", 443): [CERT],
        ("b.example", 443): [TimeoutError("timed out"), CERT],
        ("c.example", 443): [ConnectionRefusedError("first"), ConnectionRefusedError("second")],
    }
    connect = _fake_connect(script)
    a = probe_one("a.example", 443, connect=connect, attempts=2, timeout=5)
    b = probe_one("b.example", 443, connect=connect, attempts=2, timeout=5)
    c = probe_one("c.example", 443, connect=connect, attempts=2, timeout=5)
    assert (a["attempts"], a["error"], a["issuer"][1][0]["value"]) == (1, None, "Made-up CA")
    assert (b["attempts"], b["error"]) == (2, None)
    assert (c["attempts"], c["error"], c["not_after"]) == (2, "second", None)


def test_live_transport_runs_in_executors_and_never_fails(spark):
    def connect(hostname, port, timeout):
        if hostname is None or port is None:
            raise OSError("no address")
        if hostname.startswith("bad"):
            raise OSError("[Errno 111] Connection refused")
        return CERT, "192.0.2.10"

    hosts = spark.createDataFrame(
        [("good.example", 443), ("bad.example", 443), (None, 443), ("good.example", None), ("good.example", 443)],
        "hostname string, port int",
    )
    got = probe_endpoints(hosts, LiveTls(connect=connect, partitions=3, concurrency=4)).collect()
    assert len(got) == 5
    errors = sorted((r.hostname or "", r.error or "") for r in got)
    assert errors == [("", "no address"), ("bad.example", "[Errno 111] Connection refused"),
                      ("good.example", ""), ("good.example", ""), ("good.example", "no address")]
    good = [r for r in got if r.error is None][0]
    assert good.issuer[1][0]["value"] == "Made-up CA" and good.attempts == 1


def test_live_transport_through_the_whole_audit(spark, scratch_dir):
    from certwatch.config import AuditSettings, utc
    from certwatch.operators.pipeline import run_audit
    from certwatch.sources.store import SnapshotTable

    # A made-up fleet: one good endpoint, one refusing, one expired, one malformed name.
    def connect(hostname, port, timeout):
        if hostname == "good.example":
            return CERT, "192.0.2.10"
        if hostname == "expired.example":
            raise OSError("[SSL: CERTIFICATE_VERIFY_FAILED] certificate verify failed: certificate has expired")
        raise OSError("[Errno 111] Connection refused")

    hosts = spark.createDataFrame(
        [("good.example", 443), ("down.example", 443), ("expired.example", 443), ("bad_name.example", 443)],
        "hostname string, port int",
    )
    run = run_audit(
        hosts,
        LiveTls(connect=connect, partitions=2, concurrency=2),
        AuditSettings(clock=utc(2025, 5, 20), run_date="2025-05-20 00:00:00"),
        SnapshotTable(spark, f"{scratch_dir}/observations"),
        SnapshotTable(spark, f"{scratch_dir}/results"),
    )
    results = {r.hostname: r for r in run.results.collect()}
    assert results["good.example"].cert_status == "expiring soon" and results["good.example"].days_to_expiry == 16
    assert results["down.example"].issue_category == "NETWORK_ERROR"
    assert results["expired.example"].cert_status == "expired"
    assert results["bad_name.example"].issue_category == "DATA_INPUT_ERROR"
    summary = run.summary.first()
    assert (summary.expired, summary.expiring_soon, summary.invalid) == (1, 1, 2)
