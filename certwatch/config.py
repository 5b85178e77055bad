"""Defaults and fixed schemas of the audit."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import types as T

# Days before expiry at which a certificate counts as "expiring soon" (inclusive).
DEFAULT_THRESHOLD_DAYS = 30
# Handshake attempts per endpoint; the first success wins.
DEFAULT_ATTEMPTS = 2
# Seconds allowed for each connect and each handshake of a live probe.
DEFAULT_TIMEOUT_SECONDS = 5.0
# Text format of the run stamp stored in every results row.
RUN_DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"

DN_TYPE = T.ArrayType(
    T.ArrayType(
        T.StructType(
            [T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]
        )
    )
)

# What one probe of one endpoint returns: the certificate text or the last error.
OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("hostname", T.StringType()),
        T.StructField("port", T.IntegerType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("not_before", T.StringType()),
        T.StructField("not_after", T.StringType()),
        T.StructField("issuer", DN_TYPE),
        T.StructField("subject", DN_TYPE),
        T.StructField("error", T.StringType()),
    ]
)

# The 13 columns of a stored audit result, in order.
RESULT_SCHEMA = T.StructType(
    [
        T.StructField("hostname", T.StringType()),
        T.StructField("port", T.IntegerType()),
        T.StructField("is_valid", T.BooleanType()),
        T.StructField("cert_issuer", T.StringType()),
        T.StructField("cert_subject", T.StringType()),
        T.StructField("valid_from", T.StringType()),
        T.StructField("valid_to", T.StringType()),
        T.StructField("days_to_expiry", T.IntegerType()),
        T.StructField("cert_status", T.StringType()),
        T.StructField("issue_category", T.StringType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("alert_type", T.StringType()),
        T.StructField("run_date", T.StringType()),
    ]
)
RESULT_COLUMNS = [f.name for f in RESULT_SCHEMA.fields]


@dataclass(frozen=True)
class AuditSettings:
    """Parameters of one audit run.

    ``clock`` fixes "now" for expiry; ``None`` means each observation's own
    ``observed_at``. ``run_date`` fixes the run stamp; ``None`` means the current
    time in the session zone, read once per query.
    """

    threshold_days: int = DEFAULT_THRESHOLD_DAYS
    clock: datetime | None = None
    run_date: str | None = None


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0) -> datetime:
    """A timezone-aware UTC datetime, for fixed clocks."""
    return datetime(year, month, day, hour, minute, second, tzinfo=timezone.utc)
