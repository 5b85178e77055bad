"""Finding buckets over stored results.

The three predicates are independent: a row may sit in two buckets, valid rows
sit in none, and a NULL status is in none. The invalid bucket keys on the issue
category, not on the status text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OK_CATEGORY = "SSL_CERT_OK"
# Bucket names in report order.
BUCKETS = ["expired", "expiring", "invalid"]


def _status(status: Column | str) -> Column:
    return F.lower(F.col(status) if isinstance(status, str) else status)


def is_expired_finding(status: Column | str = "cert_status") -> Column:
    return F.coalesce(_status(status).contains("expired"), F.lit(False))


def is_expiring_finding(status: Column | str = "cert_status") -> Column:
    return F.coalesce(_status(status).contains("expiring"), F.lit(False))


def is_invalid_finding(
    status: Column | str = "cert_status", category: Column | str = "issue_category"
) -> Column:
    cat = F.col(category) if isinstance(category, str) else category
    return F.coalesce(
        (cat != F.lit(OK_CATEGORY)) & ~_status(status).contains("expired"), F.lit(False)
    )


def bucket_predicates() -> dict[str, Column]:
    return {
        "expired": is_expired_finding(),
        "expiring": is_expiring_finding(),
        "invalid": is_invalid_finding(),
    }
