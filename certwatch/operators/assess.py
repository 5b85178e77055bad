"""Assessment of probe observations into the 13-column audit result.

A probe succeeds when it returned a certificate (``error`` is NULL) and both
validity texts parse. Successes get issuer, subject, UTC validity dates, whole
days left and an expiry status; failures get ``N/A`` sentinels, a category and a
status from the error rules. Everything is a native column expression, so the
whole step runs inside one whole-stage-codegen stage after the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from certwatch.config import RESULT_COLUMNS, RUN_DATE_FORMAT, AuditSettings
from certwatch.functions.errors import classify_text, error_text, failure_status
from certwatch.functions.hostname import is_valid_hostname
from certwatch.functions.names import NOT_AVAILABLE, issuer_organization, subject_common_name
from certwatch.functions.validity import (
    days_until,
    expiry_status,
    parse_cert_time,
    timestamp_literal,
    utc_date_text,
)

UNPARSABLE_CERTIFICATE = "unparsable certificate"
OK_CATEGORY = "SSL_CERT_OK"
NO_ALERT = "NO_ALERT"
INVALID_ALERT = "INVALID_ALERT"


def run_stamp(run_date: str | None) -> Column:
    """The run stamp: a fixed text, or the current time in the session zone."""
    if run_date is not None:
        return F.lit(run_date)
    return F.date_format(F.current_timestamp(), RUN_DATE_FORMAT)


def stamp_run(results: DataFrame, run_date: str | None = None) -> DataFrame:
    """Put one run stamp on every row (a fixed text, or now in the session zone)."""
    return results.withColumn("run_date", run_stamp(run_date))


def assess_columns(observations: DataFrame, settings: AuditSettings = AuditSettings()) -> DataFrame:
    """Add the assessed result columns (and ``error_label``) to every observation row.

    Input columns used: hostname, port, observed_at, not_before, not_after, issuer,
    subject, error. Other input columns are kept, so callers can carry
    ``received_at`` and friends through.
    """
    now = F.col("observed_at") if settings.clock is None else timestamp_literal(settings.clock)
    parsed = observations.withColumns(
        {
            "_now": now,
            "_not_before_ts": parse_cert_time("not_before"),
            "_not_after_ts": parse_cert_time("not_after"),
        }
    )
    ok = F.col("error").isNull() & F.col("_not_before_ts").isNotNull() & F.col("_not_after_ts").isNotNull()
    message = F.coalesce(F.col("error"), F.lit(UNPARSABLE_CERTIFICATE))
    graded = parsed.withColumns(
        {
            "_ok": ok,
            "_days": days_until("_not_after_ts", "_now"),
            "_message": message,
        }
    )
    # Inputs of the error rules, computed once and only for failed probes.
    failed = ~F.col("_ok")
    staged = graded.withColumns(
        {
            "_host_ok": F.when(failed, is_valid_hostname("hostname")),
            "_text": F.when(failed, error_text("_message")),
        }
    )
    classified = staged.withColumn(
        "_class", F.when(failed, classify_text(F.col("_host_ok"), F.col("_text")))
    )
    ok_col = F.col("_ok")
    na = F.lit(NOT_AVAILABLE)
    assessed = classified.withColumns(
        {
            "is_valid": ok_col,
            "cert_issuer": F.when(ok_col, issuer_organization("issuer")).otherwise(na),
            "cert_subject": F.when(ok_col, subject_common_name("subject")).otherwise(na),
            "valid_from": F.when(ok_col, utc_date_text("_not_before_ts")).otherwise(na),
            "valid_to": F.when(ok_col, utc_date_text("_not_after_ts")).otherwise(na),
            "days_to_expiry": F.when(ok_col, F.col("_days")),
            "cert_status": F.when(
                ok_col,
                expiry_status("_not_after_ts", "_now", F.col("_days"), settings.threshold_days),
            ).otherwise(failure_status(F.col("_class.error_label"))),
            "issue_category": F.when(ok_col, F.lit(OK_CATEGORY)).otherwise(
                F.col("_class.issue_category")
            ),
            "error_label": F.col("_class.error_label"),
            "error_message": F.when(ok_col, F.lit("")).otherwise(F.col("_message")),
            "alert_type": F.when(ok_col, F.lit(NO_ALERT)).otherwise(F.lit(INVALID_ALERT)),
        }
    )
    helpers = ["_now", "_not_before_ts", "_not_after_ts", "_ok", "_days", "_class", "_message", "_host_ok", "_text"]
    return stamp_run(assessed.drop(*helpers), settings.run_date)


def assess(observations: DataFrame, settings: AuditSettings = AuditSettings()) -> DataFrame:
    """One 13-column result row per observation row, duplicates kept."""
    return assess_columns(observations, settings).select(*RESULT_COLUMNS)
