"""Checks of stored results: against the probe log, and against what an audit can write at all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from certwatch.config import DEFAULT_THRESHOLD_DAYS, RESULT_COLUMNS, AuditSettings
from certwatch.functions.errors import failure_status, normalize_status, with_error_class
from certwatch.functions.names import NOT_AVAILABLE
from certwatch.functions.validity import run_time
from certwatch.operators.assess import INVALID_ALERT, NO_ALERT, OK_CATEGORY, assess_columns
from certwatch.operators.findings import latest_run
from certwatch.operators.keys import ENDPOINT, endpoint_key, with_endpoint
from certwatch.operators.probe_log import PROBE_ORDER


def reconcile_latest_run(results: DataFrame, observations: DataFrame, threshold_days: int = DEFAULT_THRESHOLD_DAYS) -> DataFrame:
    """Whether each status that the latest run stored agrees with the endpoint's latest observation before the run."""
    run_at = run_time(results.select(F.max("run_date")).scalar())
    stored = latest_run(results).select(endpoint_key().alias(ENDPOINT), normalize_status("cert_status").alias("stored_status")).distinct()

    kept = ["hostname", "port", "observed_at", "received_at", "not_before", "not_after", "issuer", "subject", "error"]
    known = with_endpoint(observations.select(*kept).where(F.col("observed_at") <= run_at))
    latest = known.groupBy(ENDPOINT).agg(F.max_by(F.struct(*kept), F.struct(*PROBE_ORDER)).alias("_seen")).select("_seen.*")
    # Judged at the time of the run, not at that of the probe.
    judged = assess_columns(latest.withColumns({"_seen_at": F.col("observed_at"), "observed_at": run_at}), AuditSettings(threshold_days=threshold_days))
    probed = judged.select(endpoint_key().alias(ENDPOINT), F.col("_seen_at").alias("observed_at"), F.col("cert_status").alias("probed_status"))

    outcome = F.when(F.col("observed_at").isNull(), "no probe").when(F.col("stored_status") == F.col("probed_status"), "agrees").otherwise("differs")
    return stored.join(probed, ENDPOINT, "left").select(f"{ENDPOINT}.hostname", f"{ENDPOINT}.port", "stored_status", "observed_at", "probed_status", outcome.alias("outcome"))


def _is_date(text: str) -> Column:
    return F.col(text).rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.try_to_timestamp(F.col(text), F.lit("yyyy-MM-dd")).isNotNull()


def with_problems(results: DataFrame, threshold_days: int = DEFAULT_THRESHOLD_DAYS) -> DataFrame:
    """Stored results with ``problems``, the columns whose values no audit run could have written; empty for sound rows."""
    days, status, message = F.col("days_to_expiry"), F.col("cert_status"), F.col("error_message")
    by_days = F.when(days < 0, status == "expired").when(days <= threshold_days, status == "expiring soon").when(days.isNotNull(), status == "valid")
    missing = lambda name: F.col(name) == NOT_AVAILABLE
    # The rule of each column for results with a certificate, and for those without one.
    rules = {
        "cert_issuer": (F.col("cert_issuer").isNotNull(), missing("cert_issuer")),
        "cert_subject": (F.col("cert_subject").isNotNull(), missing("cert_subject")),
        "valid_from": (_is_date("valid_from"), missing("valid_from")),
        "valid_to": (_is_date("valid_to"), missing("valid_to")),
        "days_to_expiry": (days.isNotNull(), days.isNull()),
        "cert_status": (F.when(days.isNull(), status.isin("expired", "expiring soon", "valid")).otherwise(by_days), message.isNull() | (status == failure_status("_class.error_label"))),
        "issue_category": (F.col("issue_category") == OK_CATEGORY, message.isNull() | (F.col("issue_category") == F.col("_class.issue_category"))),
        "error_message": (message == "", message.isNotNull()),
        "alert_type": (F.col("alert_type") == NO_ALERT, F.col("alert_type") == INVALID_ALERT),
    }
    broken = [F.when(~F.coalesce(F.when(F.col("is_valid"), valid).otherwise(failed), F.lit(False)), F.lit(name)) for name, (valid, failed) in rules.items()]
    return with_error_class(results, error="error_message").select(*RESULT_COLUMNS, F.array_compact(F.array(*broken)).alias("problems"))
