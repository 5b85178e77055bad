"""Every job that has expected-result SQL matches it, on sf0.01 and on the odd-rows tables."""

import pytest

from certwatch.plans import audit, history, inventory, probe_log, rules, streams
from certwatch.plans import sql as expected
from tests.compare import assert_same

CASES = [
    ("scan_hosts", audit.scan_hosts, expected.SCAN_HOSTS),
    ("read_snapshot", audit.read_snapshot, expected.READ_SNAPSHOT),
    ("write_snapshot", audit.write_snapshot, expected.WRITE_SNAPSHOT),
    ("validate_hostname", rules.validate_hostname, expected.VALIDATE_HOSTNAME),
    ("classify_error", rules.classify_error, expected.CLASSIFY_ERROR),
    ("normalize_status", rules.normalize_status, expected.NORMALIZE_STATUS),
    ("parse_validity", rules.parse_validity, expected.PARSE_VALIDITY),
    ("days_to_expiry", rules.days_to_expiry, expected.DAYS_TO_EXPIRY),
    ("expiry_status", rules.expiry_status, expected.EXPIRY_STATUS),
    ("extract_issuer", rules.extract_issuer, expected.EXTRACT_ISSUER),
    ("extract_subject", rules.extract_subject, expected.EXTRACT_SUBJECT),
    ("format_validity", rules.format_validity, expected.FORMAT_VALIDITY),
    ("lowercase_status", rules.lowercase_status, expected.LOWERCASE_STATUS),
    ("latest_run_date", rules.latest_run_date, expected.LATEST_RUN_DATE),
    ("filter_latest_run", rules.filter_latest_run, expected.FILTER_LATEST_RUN),
    ("filter_expired", rules.filter_expired, expected.FILTER_EXPIRED),
    ("filter_expiring", rules.filter_expiring, expected.FILTER_EXPIRING),
    ("filter_invalid", rules.filter_invalid, expected.FILTER_INVALID),
    ("report_summary", audit.report_summary, expected.REPORT_SUMMARY),
    ("report_sections", audit.report_sections, expected.REPORT_SECTIONS),
    ("report_expired", audit.report_expired, expected.REPORT_EXPIRED),
    ("report_expiring", audit.report_expiring, expected.REPORT_EXPIRING),
    ("report_invalid", audit.report_invalid, expected.REPORT_INVALID),
    ("audit_report", audit.audit_report, expected.AUDIT_REPORT),
    ("assess_probe_log", audit.assess_probe_log, expected.ASSESS_PROBE_LOG),
    ("probe_endpoints", audit.probe_endpoints, expected.PROBE_ENDPOINTS),
    ("probe_retry", audit.probe_retry, expected.PROBE_RETRY),
    ("certificate_audit_run", audit.certificate_audit_run, expected.CERTIFICATE_AUDIT_RUN),
    ("audit_run_from_probe_log", audit.audit_run_from_probe_log, expected.AUDIT_RUN_FROM_PROBE_LOG),
    ("append_run_to_history", audit.append_run_to_history, expected.APPEND_RUN_TO_HISTORY),
    ("backfill_daily_runs", audit.backfill_daily_runs, expected.BACKFILL_DAILY_RUNS),
    ("catalog_audit_run", audit.catalog_audit_run, expected.CATALOG_AUDIT_RUN),
    ("renewal_forecast", probe_log.renewal_forecast, expected.RENEWAL_FORECAST),
    ("canonical_inventory", inventory.canonical_inventory, expected.CANONICAL_INVENTORY),
    ("latest_observation_per_endpoint", probe_log.latest_observation_per_endpoint, expected.LATEST_OBSERVATION_PER_ENDPOINT),
    ("dedupe_observations", probe_log.dedupe_observations, expected.DEDUPE_OBSERVATIONS),
    ("expiry_calendar", probe_log.expiry_calendar, expected.EXPIRY_CALENDAR),
    ("issuer_share", probe_log.issuer_share, expected.ISSUER_SHARE),
    ("failure_breakdown", probe_log.failure_breakdown, expected.FAILURE_BREAKDOWN),
    ("top_failing_endpoints", probe_log.top_failing_endpoints, expected.TOP_FAILING_ENDPOINTS),
    ("probe_success_rate", probe_log.probe_success_rate, expected.PROBE_SUCCESS_RATE),
    ("status_transitions", probe_log.status_transitions, expected.STATUS_TRANSITIONS),
    ("renewal_events", probe_log.renewal_events, expected.RENEWAL_EVENTS),
    ("issuer_changes", probe_log.issuer_changes, expected.ISSUER_CHANGES),
    ("failure_episodes", probe_log.failure_episodes, expected.FAILURE_EPISODES),
    ("certificate_lifetimes", probe_log.certificate_lifetimes, expected.CERTIFICATE_LIFETIMES),
    ("stale_endpoints", probe_log.stale_endpoints, expected.STALE_ENDPOINTS),
    ("endpoint_hostname_mismatch", probe_log.endpoint_hostname_mismatch, expected.ENDPOINT_HOSTNAME_MISMATCH),
    ("duplicate_inventory_entries", inventory.duplicate_inventory_entries, expected.DUPLICATE_INVENTORY_ENTRIES),
    ("inventory_quarantine", inventory.inventory_quarantine, expected.INVENTORY_QUARANTINE),
    ("endpoints_never_observed", inventory.endpoints_never_observed, expected.ENDPOINTS_NEVER_OBSERVED),
    ("unlisted_observed_endpoints", inventory.unlisted_observed_endpoints, expected.UNLISTED_OBSERVED_ENDPOINTS),
    ("run_summary_history", history.run_summary_history, expected.RUN_SUMMARY_HISTORY),
    ("new_findings_since_previous_run", history.new_findings_since_previous_run, expected.NEW_FINDINGS_SINCE_PREVIOUS_RUN),
    ("resolved_findings_since_previous_run", history.resolved_findings_since_previous_run, expected.RESOLVED_FINDINGS_SINCE_PREVIOUS_RUN),
    ("findings_by_owner", history.findings_by_owner, expected.FINDINGS_BY_OWNER),
    ("renewal_worklist", probe_log.renewal_worklist, expected.RENEWAL_WORKLIST),
    ("renewal_rollout", probe_log.renewal_rollout, expected.RENEWAL_ROLLOUT),
    ("remediation_times", history.remediation_times, expected.REMEDIATION_TIMES),
    ("reconcile_run_with_probe_log", history.reconcile_run_with_probe_log, expected.RECONCILE_RUN_WITH_PROBE_LOG),
    ("results_quarantine", history.results_quarantine, expected.RESULTS_QUARANTINE),
    ("resume_probe_after_stop", audit.resume_probe_after_stop, expected.RESUME_PROBE_AFTER_STOP),
    ("upsert_endpoint_state", streams.upsert_endpoint_state, expected.UPSERT_ENDPOINT_STATE),
    ("streaming_endpoint_status", streams.streaming_endpoint_status, expected.STREAMING_ENDPOINT_STATUS),
    ("streaming_hourly_failure_counts", streams.streaming_hourly_failure_counts, expected.STREAMING_HOURLY_FAILURE_COUNTS),
    ("streaming_dedupe_observations", streams.streaming_dedupe_observations, expected.STREAMING_DEDUPE_OBSERVATIONS),
    ("streaming_expiry_alerts", streams.streaming_expiry_alerts, expected.STREAMING_EXPIRY_ALERTS),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, tables, name, job, sql):
    data_dir = request.getfixturevalue(tables)
    assert_same(job(spark, data_dir), sql, data_dir)
