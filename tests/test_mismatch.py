"""Subject common names against probed hostnames, on rows built here."""

from datetime import datetime, timezone

from certwatch.operators.probe_log import hostname_mismatches

T = datetime(2024, 1, 1, tzinfo=timezone.utc)
SCHEMA = (
    "hostname string, port int, observed_at timestamp, received_at timestamp, attempts int, peer_address string, "
    "serial_number string, not_before string, not_after string, issuer array<array<struct<key:string,value:string>>>, "
    "subject array<array<struct<key:string,value:string>>>, error string"
)


def _row(host, common_name, port=443, error=None):
    """A made-up successful (or failed) probe row."""
    subject = None if common_name is None else [[{"key": "commonName", "value": common_name}]]
    return (host, port, T, T, 1, None, None, "x", "y", None, subject, error)


def test_wildcards_cover_one_label_and_case_does_not_matter(spark):
    rows = [
        _row("a.b.example", "*.b.example"),
        _row("b.example", "*.b.example", port=1),
        _row("x.a.b.example", "*.b.example", port=2),
        _row("A.example", "a.EXAMPLE"),
        _row("single", "*.single"),
        _row("c.example", None),
        _row("d.example", "other.example"),
        _row("e.example", "wrong.example", error="timed out"),
    ]
    got = sorted((r.hostname, r.cert_subject) for r in hostname_mismatches(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [("b.example", "*.b.example"), ("c.example", "N/A"), ("d.example", "other.example"),
                   ("single", "*.single"), ("x.a.b.example", "*.b.example")]
