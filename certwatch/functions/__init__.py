"""Column -> Column rules of the audit, all native Spark expressions."""

from certwatch.functions.buckets import (
    BUCKETS,
    is_expired_finding,
    is_expiring_finding,
    is_invalid_finding,
)
from certwatch.functions.errors import classify_error, normalize_status
from certwatch.functions.hostname import is_valid_hostname
from certwatch.functions.names import issuer_organization, subject_common_name
from certwatch.functions.validity import (
    days_until,
    expiry_status,
    parse_cert_time,
    utc_date_text,
)

__all__ = [
    "BUCKETS",
    "classify_error",
    "days_until",
    "expiry_status",
    "is_expired_finding",
    "is_expiring_finding",
    "is_invalid_finding",
    "is_valid_hostname",
    "issuer_organization",
    "normalize_status",
    "parse_cert_time",
    "subject_common_name",
    "utc_date_text",
]
