"""Report content over the latest run: summary counts, sections and detail tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from certwatch.functions.buckets import (
    is_expired_finding,
    is_expiring_finding,
    is_invalid_finding,
)
from certwatch.operators.findings import expired, expiring, findings_long, invalid

# Report sections in order: bucket, title and the summary column holding its count.
SECTIONS = [
    ("expired", "Expired Certificates", "expired"),
    ("expiring", "Expiring Soon Certificates", "expiring_soon"),
    ("invalid", "Invalid Certificates", "invalid"),
]


def summary(latest: DataFrame) -> DataFrame:
    """One row of bucket sizes, computed in a single aggregate; zeros when empty."""
    return latest.agg(
        F.count_if(is_expired_finding()).alias("expired"),
        F.count_if(is_expiring_finding()).alias("expiring_soon"),
        F.count_if(is_invalid_finding()).alias("invalid"),
    )


def sections(summary_row: DataFrame) -> DataFrame:
    """Three rows in fixed order; an empty section keeps its row and a 'No ...' line."""
    entries = [
        F.struct(
            F.lit(i + 1).alias("section_order"),
            F.lit(title).alias("title"),
            F.col(column).alias("row_count"),
        )
        for i, (_, title, column) in enumerate(SECTIONS)
    ]
    rows = summary_row.select(F.inline(F.array(*entries)))
    return rows.withColumn(
        "empty_message",
        F.when(
            F.col("row_count") == 0,
            F.concat(F.lit("No "), F.lower(F.col("title")), F.lit(".")),
        ),
    )


def expired_table(latest: DataFrame) -> DataFrame:
    return expired(latest).select("hostname", "port", "cert_issuer", "valid_to")


def expiring_table(latest: DataFrame) -> DataFrame:
    return expiring(latest).select("hostname", "port", "cert_issuer", "valid_to", "days_to_expiry")


def invalid_table(latest: DataFrame) -> DataFrame:
    return invalid(latest).select("hostname", "port", "error_message")


def report_rows(latest: DataFrame) -> DataFrame:
    """Every finding under its section, in one pass over the rows.

    Columns a section does not show are NULL; stored NULLs stay NULL.
    """
    shown = {
        "expired": {"cert_issuer", "valid_to"},
        "expiring": {"cert_issuer", "valid_to", "days_to_expiry"},
        "invalid": {"error_message"},
    }
    long = findings_long(
        latest,
        ["hostname", "port", "cert_issuer", "valid_to", "days_to_expiry", "error_message", "cert_status", "issue_category"],
    )

    def show(column: str):
        sections_showing = [b for b, cols in shown.items() if column in cols]
        return F.when(F.col("bucket").isin(*sections_showing), F.col(column)).alias(column)

    return long.select(
        F.col("bucket").alias("section"),
        "hostname",
        "port",
        show("cert_issuer"),
        show("valid_to"),
        show("days_to_expiry"),
        show("error_message"),
    )
