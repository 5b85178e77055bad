"""Properties of the assessment and buckets over generated observation rows."""

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from certwatch.config import AuditSettings, OBSERVATION_SCHEMA
from certwatch.operators import findings, report
from certwatch.operators.assess import assess

BASE = datetime(2024, 2, 1, 12, tzinfo=timezone.utc)
# Made-up endpoint names and error texts, some of them malformed on purpose.
HOSTS = ["a.example", "B.EXAMPLE", "bad_name.example", "", None, "a.example.", "192.0.2.1"]
ERRORS = [None, None, None, "timed out", "certificate has expired", "", "self signed", "boom"]
TEXTS = ["Jun  5 01:02:03 2025 GMT", "Feb  3 12:00:00 2024 GMT", "Jan 31 12:00:00 2024 GMT",
         "Feb 30 00:00:00 2025 GMT", "junk", None]
DN = [[{"key": "organizationName", "value": "Made-up CA"}]]

rows = st.lists(
    st.tuples(
        st.sampled_from(HOSTS),
        st.sampled_from([443, None, 8443]),
        st.integers(min_value=-100, max_value=100),
        st.sampled_from(ERRORS),
        st.sampled_from(TEXTS),
        st.sampled_from(TEXTS),
    ),
    min_size=0,
    max_size=25,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_assessment_properties(spark, generated):
    data = [
        (h, p, BASE + timedelta(days=d), 1 if e is None else 2, nb if e is None else None,
         na if e is None else None, DN if e is None else None, None, e)
        for h, p, d, e, nb, na in generated
    ]
    obs = spark.createDataFrame(data, OBSERVATION_SCHEMA)
    results = assess(obs, AuditSettings(run_date="2024-02-01 12:00:00")).cache()
    out = results.collect()
    assert len(out) == len(data)
    assert {r.cert_status for r in out} <= {"valid", "expiring soon", "expired", "invalid"}
    for r in out:
        assert r.is_valid == (r.issue_category == "SSL_CERT_OK") == (r.alert_type == "NO_ALERT")
        assert (r.days_to_expiry is None) == (not r.is_valid)
    expired, expiring, invalid = (b.collect() for b in findings.split_findings(results))
    keys = [set(map(repr, b)) for b in (expired, expiring, invalid)]
    assert not (keys[0] & keys[1]) and not (keys[0] & keys[2]) and not (keys[1] & keys[2])
    summary = report.summary(results).first()
    assert (summary.expired, summary.expiring_soon, summary.invalid) == (len(expired), len(expiring), len(invalid))
    results.unpersist()
