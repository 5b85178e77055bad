"""Report tables and the latest-run filter on results rows built here."""

from certwatch.config import RESULT_SCHEMA
from certwatch.operators import findings, report


def _row(host, status, category, run, port=443, message=""):
    """A made-up stored result row."""
    return (host, port, status is not None and category == "SSL_CERT_OK", "N/A", "N/A", "N/A", "N/A", None,
            status, category, message, "NO_ALERT", run)


def test_empty_input_gives_zeros_and_empty_lines(spark):
    empty = spark.createDataFrame([], RESULT_SCHEMA)
    latest = findings.latest_run(empty)
    assert latest.count() == 0
    assert findings.latest_run_date(empty).collect()[0].run_date is None
    summary = report.summary(latest).collect()[0]
    assert (summary.expired, summary.expiring_soon, summary.invalid) == (0, 0, 0)
    sections = report.sections(report.summary(latest)).orderBy("section_order").collect()
    assert [s.empty_message for s in sections] == [
        "No expired certificates.", "No expiring soon certificates.", "No invalid certificates."]


def test_latest_run_is_global_and_keeps_duplicates(spark):
    rows = [
        _row("a.example", "valid", "SSL_CERT_OK", "2024-01-01 00:00:00"),
        _row("b.example", "expired", "SSL_CERT_ERROR", "2024-01-01 00:00:00"),
        _row("a.example", "expiring soon", "SSL_CERT_OK", "2024-01-02 00:00:00"),
        _row("a.example", "expiring soon", "SSL_CERT_OK", "2024-01-02 00:00:00"),
        _row(None, "invalid", "NETWORK_ERROR", "2024-01-02 00:00:00", port=None, message="timed out"),
    ]
    df = spark.createDataFrame(rows, RESULT_SCHEMA)
    latest = findings.latest_run(df)
    assert latest.count() == 3
    assert "b.example" not in {r.hostname for r in latest.collect()}
    summary = report.summary(latest).collect()[0]
    assert (summary.expired, summary.expiring_soon, summary.invalid) == (0, 2, 1)
    sections = report.sections(report.summary(latest)).orderBy("section_order").collect()
    assert [(s.title, s.row_count, s.empty_message) for s in sections] == [
        ("Expired Certificates", 0, "No expired certificates."),
        ("Expiring Soon Certificates", 2, None),
        ("Invalid Certificates", 1, None),
    ]
    invalid = report.invalid_table(latest).collect()
    assert [(r.hostname, r.port, r.error_message) for r in invalid] == [(None, None, "timed out")]


def test_report_rows_put_a_row_in_each_of_its_buckets(spark):
    rows = [_row("a.example", "expiring soon", "NETWORK_ERROR", "2024-01-02 00:00:00", message="x")]
    long = report.report_rows(spark.createDataFrame(rows, RESULT_SCHEMA)).collect()
    assert sorted((r.section, r.error_message, r.valid_to) for r in long) == [
        ("expiring", None, "N/A"), ("invalid", "x", None)]
