"""Error classification and status normalization.

Failed probes are classified by ordered, case-insensitive substring tests over the
exception text; the first rule that holds wins. A malformed hostname overrides
every message.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from certwatch.functions._util import as_col
from certwatch.functions.hostname import is_valid_hostname

# Rule 1, tested before any message: the hostname itself is malformed.
INVALID_HOSTNAME = ("DATA_INPUT_ERROR", "Invalid Hostname")
# Rules 2-7 in order: (substrings, any of which matches), issue category, error label.
ERROR_RULES = [
    (("name or service not known",), "DATA_INPUT_ERROR", "Nonexistent Domain"),
    (("timed out", "refused"), "NETWORK_ERROR", "Unreachable"),
    (("certificate has expired",), "SSL_CERT_ERROR", "Expired"),
    (("self signed",), "SSL_CERT_ERROR", "Self-signed"),
    (("hostname mismatch", "doesn't match"), "SSL_CERT_ERROR", "Wrong Hostname"),
    (("certificate verify failed",), "SSL_CERT_ERROR", "Untrusted Root"),
]
# Rule 8: anything else.
FALLBACK = ("UNKNOWN_ERROR", "Fetch Failed")
# The label whose failures are stored with status "expired"; all others are "invalid".
EXPIRED_LABEL = "Expired"

# Status normalization: substrings tested in this order, and the status each gives.
# "invalid" comes before "valid", which it contains. Anything else is "invalid".
STATUS_RULES = [
    ("invalid", "invalid"),
    ("expired", "expired"),
    ("expiring", "expiring soon"),
    ("valid", "valid"),
]


def _pair(category: str, label: str) -> Column:
    return F.struct(F.lit(category).alias("issue_category"), F.lit(label).alias("error_label"))


def error_text(error: Column | str) -> Column:
    """The text the rules test: the error lowercased, NULL as empty."""
    return F.lower(F.coalesce(as_col(error), F.lit("")))


def classify_error(hostname: Column | str, error: Column | str) -> Column:
    """Struct ``(issue_category, error_label)`` for a failed probe."""
    return classify_text(is_valid_hostname(hostname), error_text(error))


def classify_text(hostname_ok: Column, text: Column) -> Column:
    """The ordered rules over a precomputed hostname check and :func:`error_text`.

    Callers that stage both inputs in an earlier projection lowercase a long
    error text once per row instead of once per rule.
    """
    chain = F.when(~hostname_ok, _pair(*INVALID_HOSTNAME))
    for needles, category, label in ERROR_RULES:
        hit = None
        for needle in needles:
            test = text.contains(needle)
            hit = test if hit is None else hit | test
        chain = chain.when(hit, _pair(category, label))
    return chain.otherwise(_pair(*FALLBACK))


def failure_status(error_label: Column | str) -> Column:
    """Stored status of a failed probe: ``expired`` for the Expired label, else ``invalid``."""
    return F.when(as_col(error_label) == EXPIRED_LABEL, F.lit("expired")).otherwise(
        F.lit("invalid")
    )


def normalize_status(status: Column | str) -> Column:
    """Map any status text to valid, expiring soon, expired or invalid; never NULL.

    Surrounding white space cannot change a substring test, so only case is folded.
    """
    s = F.lower(as_col(status))
    chain = F.when(s.isNull(), F.lit("invalid"))
    for needle, result in STATUS_RULES:
        chain = chain.when(s.contains(needle), F.lit(result))
    return chain.otherwise(F.lit("invalid"))


def with_error_class(df, hostname: str = "hostname", error: str = "error", name: str = "_class"):
    """Add the struct ``(issue_category, error_label)`` as column ``name``.

    The hostname check and the lowercased text are staged in their own
    projection, so each is computed once per row.
    """
    staged = df.withColumns({"_host_ok": is_valid_hostname(hostname), "_text": error_text(error)})
    return staged.withColumn(name, classify_text(F.col("_host_ok"), F.col("_text"))).drop("_host_ok", "_text")
