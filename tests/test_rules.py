"""Case tables for the audit's column rules, on rows built here."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from certwatch.config import utc
from certwatch.functions.buckets import is_expired_finding, is_expiring_finding, is_invalid_finding
from certwatch.functions.errors import classify_error, normalize_status
from certwatch.functions.hostname import is_valid_hostname
from certwatch.functions.names import issuer_organization, subject_common_name
from certwatch.functions.validity import days_until, expiry_status, parse_cert_time, utc_date_text

# Host names made up for the test, some malformed on purpose.
LABEL63 = "a" * 63
NAME253 = ".".join(["a" * 63, "b" * 63, "c" * 63, "d" * 61])

VALID_NAMES = ["a.example", "localhost", "192.0.2.1", "A.Example", "xn--bcher-kva.example",
               f"{LABEL63}.example", NAME253, "a.example\n"]
INVALID_NAMES = ["a" * 64 + ".example", NAME253 + "e", "-a.example", "a-.example", "a..example",
                 "a.example.", "a_b.example", "*.example", "bücher.example", "::1",
                 "https://a.example", "a.example:443", " a.example", "", None, "a.example\r",
                 "a.example\n\n"]


def test_name_lengths_are_as_intended():
    assert len(NAME253) == 253


@pytest.mark.parametrize("name,expected", [(n, True) for n in VALID_NAMES] + [(n, False) for n in INVALID_NAMES])
def test_validate_hostname(spark, name, expected):
    df = spark.createDataFrame([(name,)], "h string")
    assert df.select(is_valid_hostname("h")).first()[0] is expected


# Error texts made up for the test, shaped like the messages a TLS client raises.
V = "[SSL: CERTIFICATE_VERIFY_FAILED] certificate verify failed: "
ERRORS = [
    ("[Errno -2] Name or service not known", "DATA_INPUT_ERROR", "Nonexistent Domain"),
    ("timed out", "NETWORK_ERROR", "Unreachable"),
    ("[Errno 111] Connection refused", "NETWORK_ERROR", "Unreachable"),
    (V + "certificate has expired", "SSL_CERT_ERROR", "Expired"),
    (V + "self signed certificate", "SSL_CERT_ERROR", "Self-signed"),
    (V + "self-signed certificate", "SSL_CERT_ERROR", "Untrusted Root"),
    (V + "Hostname mismatch, certificate is not valid for 'a.example'.", "SSL_CERT_ERROR", "Wrong Hostname"),
    ("hostname 'a.example' doesn't match 'b.example'", "SSL_CERT_ERROR", "Wrong Hostname"),
    (V + "unable to get local issuer certificate", "SSL_CERT_ERROR", "Untrusted Root"),
    ("[Errno -3] Temporary failure in name resolution", "UNKNOWN_ERROR", "Fetch Failed"),
    (V + "Hostname mismatch, certificate is not valid for 'refused.example'.", "NETWORK_ERROR", "Unreachable"),
    ("", "UNKNOWN_ERROR", "Fetch Failed"),
]


@pytest.mark.parametrize("message,category,label", ERRORS)
def test_classify_error(spark, message, category, label):
    df = spark.createDataFrame([("a.example", message), ("a_b.example", message)], "h string, e string")
    rows = df.select(classify_error("h", "e").alias("c")).collect()
    assert (rows[0].c.issue_category, rows[0].c.error_label) == (category, label)
    assert (rows[1].c.issue_category, rows[1].c.error_label) == ("DATA_INPUT_ERROR", "Invalid Hostname")


@pytest.mark.parametrize(
    "status,expected",
    [("Expired", "expired"), (" EXPIRED ", "expired"), ("Expiring", "expiring soon"), ("Valid", "valid"),
     ("not valid", "valid"), ("invalid expired", "invalid"), ("", "invalid"), (None, "invalid"),
     ("Invalid Hostname", "invalid"), ("Nonexistent Domain", "invalid"), ("Unreachable", "invalid"),
     ("Self-signed", "invalid"), ("Wrong Hostname", "invalid"), ("Untrusted Root", "invalid"),
     ("Fetch Failed", "invalid")],
)
def test_normalize_status(spark, status, expected):
    df = spark.createDataFrame([(status,)], "s string")
    assert df.select(normalize_status("s")).first()[0] == expected


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata", "Pacific/Kiritimati"])
def test_dates_do_not_depend_on_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        texts = ["Jun 15 12:00:00 2025 GMT", "Jun  5 01:02:03 2025 GMT", "Dec 31 23:59:59 9999 GMT",
                 "jun  5 01:02:03 2025 gmt", "Feb 30 00:00:00 2025 GMT", "junk", None,
                 "2025-06-15T12:00:00Z", "Jun 15 24:00:00 2025 GMT", "Jun 15 12:00:60 2025 GMT",
                 "Jun  5 01:02:03  2025   GMT", " Jun 15 12:00:00 2025 GMT", "Jun 15 1:00:00 2025 GMT",
                 "Jun 15 12:00:00 abcd GMT", "a b c d e f g", "Jun 00 12:00:00 2025 GMT", "Feb 29 12:00:00 2024 GMT"]
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        rows = df.select(
            utc_date_text(parse_cert_time("t")).alias("d"), F.unix_seconds(parse_cert_time("t")).alias("s")
        ).collect()
        assert [r.d for r in rows] == ["2025-06-15", "2025-06-05", "9999-12-31", "2025-06-05",
                                       None, None, None, None, None, None, "2025-06-05", None, None,
                                       None, None, None, "2024-02-29"]
        assert rows[1].s == int(datetime(2025, 6, 5, 1, 2, 3, tzinfo=timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


AS_OF = utc(2024, 2, 1, 12)


@pytest.mark.parametrize(
    "offset,days,status",
    [(-86401, -2, "expired"), (-1, -1, "expired"), (0, 0, "expiring soon"), (43200, 0, "expiring soon"),
     (2678399, 30, "expiring soon"), (2678400, 31, "valid")],
)
def test_expiry_boundaries(spark, offset, days, status):
    not_after = AS_OF + timedelta(seconds=offset)
    df = spark.createDataFrame([(not_after, AS_OF)], "na timestamp, now timestamp")
    d = days_until("na", "now")
    row = df.select(d.alias("d"), expiry_status("na", "now", d, 30).alias("s")).first()
    assert (row.d, row.s) == (days, status)


def test_days_are_floored_to_the_microsecond(spark):
    now = AS_OF
    cases = [(now - timedelta(microseconds=1), -1), (now + timedelta(days=1, microseconds=-1), 0)]
    df = spark.createDataFrame([(na, now) for na, _ in cases], "na timestamp, now timestamp")
    assert [r[0] for r in df.select(days_until("na", "now")).collect()] == [d for _, d in cases]


def _dn(*rdns):
    return [[{"key": k, "value": v} for k, v in rdn] for rdn in rdns]


@pytest.mark.parametrize(
    "dn,expected",
    [(_dn([("C", "US")], [("O", "one")]), "one"), (_dn([("O", "one")], [("O", "two")]), "two"),
     (_dn([("C", "US"), ("O", "hidden")]), "N/A"), (_dn([("C", "US")]), "N/A"), ([], "N/A"), (None, "N/A"),
     (_dn([], [("O", "after empty")]), "after empty"), (_dn([("O", " Spaced ")]), " Spaced ")],
)
def test_distinguished_names(spark, dn, expected):
    def long_names(d):
        if d is None:
            return None
        names = {"O": "organizationName", "C": "countryName"}
        return [[{"key": names[p["key"]], "value": p["value"]} for p in rdn] for rdn in d]

    def common(d):
        if d is None:
            return None
        names = {"O": "commonName", "C": "countryName"}
        return [[{"key": names[p["key"]], "value": p["value"]} for p in rdn] for rdn in d]

    schema = "i array<array<struct<key:string,value:string>>>, s array<array<struct<key:string,value:string>>>"
    df = spark.createDataFrame([(long_names(dn), common(dn))], schema)
    row = df.select(issuer_organization("i").alias("o"), subject_common_name("s").alias("c")).first()
    assert (row.o, row.c) == (expected, expected)


@pytest.mark.parametrize(
    "status,category,buckets",
    [("valid", "SSL_CERT_OK", set()), ("expiring soon", "SSL_CERT_OK", {"expiring"}),
     ("EXPIRED", "SSL_CERT_OK", {"expired"}), ("expired", "SSL_CERT_ERROR", {"expired"}),
     ("invalid", "NETWORK_ERROR", {"invalid"}), ("expiring soon", "NETWORK_ERROR", {"expiring", "invalid"}),
     (None, "NETWORK_ERROR", set()), ("invalid", None, set()), ("", "NETWORK_ERROR", {"invalid"})],
)
def test_buckets(spark, status, category, buckets):
    df = spark.createDataFrame([(status, category)], "cert_status string, issue_category string")
    row = df.select(
        is_expired_finding().alias("expired"), is_expiring_finding().alias("expiring"), is_invalid_finding().alias("invalid")
    ).first()
    assert {k for k, v in row.asDict().items() if v} == buckets
