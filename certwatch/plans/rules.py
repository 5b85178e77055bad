"""Jobs that apply one audit rule to every row of an input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certwatch.config import DEFAULT_THRESHOLD_DAYS
from certwatch.functions.errors import with_error_class
from certwatch.functions.errors import normalize_status as status_rule
from certwatch.functions.hostname import is_valid_hostname
from certwatch.functions.names import issuer_organization, subject_common_name
from certwatch.functions.validity import (
    days_until,
    expiry_status as status_at,
    parse_cert_time,
    utc_date_text,
)
from certwatch.operators import findings
from certwatch.operators.columns import evaluate_once
from certwatch.sources.tables import AUDIT_RESULTS, ENDPOINTS, OBSERVATIONS, read_table


def _successes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, OBSERVATIONS).where(F.col("error").isNull())


def validate_hostname(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every inventory row flagged as well formed or not."""
    endpoints = read_table(spark, data_dir, ENDPOINTS)
    return endpoints.select("hostname", "port", is_valid_hostname("hostname").alias("is_valid_hostname"))


def classify_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue category and detailed label of every failed probe."""
    failed = read_table(spark, data_dir, OBSERVATIONS).where(F.col("error").isNotNull())
    classified = with_error_class(failed.select("hostname", "port", "observed_at", "error"), name="_c")
    return classified.select(
        "hostname",
        "port",
        "observed_at",
        "error",
        F.col("_c.issue_category").alias("issue_category"),
        F.col("_c.error_label").alias("error_label"),
    )


def normalize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored status mapped to valid, expiring soon, expired or invalid."""
    results = read_table(spark, data_dir, AUDIT_RESULTS)
    return results.select(
        "hostname", "port", "run_date", "cert_status", status_rule("cert_status").alias("normalized_status")
    )


def parse_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both validity bounds of every successful probe as UTC timestamps."""
    return _successes(spark, data_dir).select(
        "hostname",
        "port",
        "observed_at",
        parse_cert_time("not_before").alias("not_before_ts"),
        parse_cert_time("not_after").alias("not_after_ts"),
    )


def _with_not_after(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = evaluate_once(_successes(spark, data_dir), {"_not_after": parse_cert_time("not_after")})
    return parsed.where(F.col("_not_after").isNotNull())


def days_to_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days left at each successful probe, rounded toward minus infinity."""
    return _with_not_after(spark, data_dir).select(
        "hostname",
        "port",
        "observed_at",
        F.col("_not_after").alias("not_after"),
        days_until("_not_after", "observed_at").alias("days_to_expiry"),
    )


def expiry_status(spark: SparkSession, data_dir: str, threshold_days: int = DEFAULT_THRESHOLD_DAYS) -> DataFrame:
    """Expired, expiring soon or valid at each successful probe."""
    rows = _with_not_after(spark, data_dir).withColumn("_days", days_until("_not_after", "observed_at"))
    return rows.select(
        "hostname",
        "port",
        "observed_at",
        F.col("_days").alias("days_to_expiry"),
        status_at("_not_after", "observed_at", F.col("_days"), threshold_days).alias("cert_status"),
    )


def extract_issuer(spark: SparkSession, data_dir: str) -> DataFrame:
    return _successes(spark, data_dir).select(
        "hostname", "port", "observed_at", issuer_organization("issuer").alias("cert_issuer")
    )


def extract_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    return _successes(spark, data_dir).select(
        "hostname", "port", "observed_at", subject_common_name("subject").alias("cert_subject")
    )


def format_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC calendar dates of both bounds, for probes where both parse."""
    parsed = evaluate_once(
        _successes(spark, data_dir), {"_nb": parse_cert_time("not_before"), "_na": parse_cert_time("not_after")}
    )
    return parsed.where(F.col("_nb").isNotNull() & F.col("_na").isNotNull()).select(
        "hostname",
        "port",
        "observed_at",
        utc_date_text("_nb").alias("valid_from"),
        utc_date_text("_na").alias("valid_to"),
    )


def lowercase_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return findings.lowercase_status(read_table(spark, data_dir, AUDIT_RESULTS))


def latest_run_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return findings.latest_run_date(read_table(spark, data_dir, AUDIT_RESULTS))


def filter_latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return findings.latest_run(read_table(spark, data_dir, AUDIT_RESULTS))


def filter_expired(spark: SparkSession, data_dir: str) -> DataFrame:
    return findings.expired(read_table(spark, data_dir, AUDIT_RESULTS))


def filter_expiring(spark: SparkSession, data_dir: str) -> DataFrame:
    return findings.expiring(read_table(spark, data_dir, AUDIT_RESULTS))


def filter_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    return findings.invalid(read_table(spark, data_dir, AUDIT_RESULTS))
