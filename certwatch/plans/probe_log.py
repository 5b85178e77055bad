"""Jobs over the probe log: the fleet's current picture, trends and outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from certwatch.operators import probe_log, renewals
from certwatch.operators.sequence import dedupe_probes
from certwatch.plans.audit import AUDIT_CLOCK
from certwatch.sources.tables import ENDPOINTS, OBSERVATIONS, read_table


def _observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, OBSERVATIONS)


def latest_observation_per_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    return probe_log.latest_observations(_observations(spark, data_dir))


def dedupe_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_probes(_observations(spark, data_dir))


def expiry_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return probe_log.expiry_calendar(_observations(spark, data_dir), AUDIT_CLOCK)


def issuer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return probe_log.issuer_share(_observations(spark, data_dir))


def failure_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return probe_log.failure_breakdown(_observations(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return probe_log.status_transitions(_observations(spark, data_dir))


def renewal_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return probe_log.renewal_events(_observations(spark, data_dir))


def renewal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return probe_log.renewal_forecast(_observations(spark, data_dir), AUDIT_CLOCK)


def renewal_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    return renewals.renewal_worklist(_observations(spark, data_dir), read_table(spark, data_dir, ENDPOINTS), AUDIT_CLOCK)


def renewal_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    return renewals.renewal_rollout(_observations(spark, data_dir))


def top_failing_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return probe_log.top_failing_endpoints(_observations(spark, data_dir), k=20)


def probe_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return probe_log.probe_success_rate(_observations(spark, data_dir))


def issuer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return probe_log.issuer_changes(_observations(spark, data_dir))


def approx_distinct_endpoints_per_issuer(spark: SparkSession, data_dir: str) -> DataFrame:
    return probe_log.approx_distinct_endpoints_per_issuer(_observations(spark, data_dir))


def approx_days_to_expiry_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return probe_log.approx_days_to_expiry_quantiles(_observations(spark, data_dir))


def failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return probe_log.failure_episodes(_observations(spark, data_dir))


def certificate_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    return probe_log.certificate_lifetimes(_observations(spark, data_dir))


def stale_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return probe_log.stale_endpoints(_observations(spark, data_dir), AUDIT_CLOCK)


def endpoint_hostname_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return probe_log.hostname_mismatches(_observations(spark, data_dir))
