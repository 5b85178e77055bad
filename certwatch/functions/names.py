"""Distinguished names: issuer organization and subject common name.

A DN is a list of relative names, each a list of key/value pairs. Only the first
pair of each relative name counts, and among those the last one with the wanted
key wins. Array functions are used rather than a map, so duplicate keys never
raise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from certwatch.functions._util import as_col

NOT_AVAILABLE = "N/A"
ORGANIZATION = "organizationName"
COMMON_NAME = "commonName"


def dn_attribute(dn: Column | str, key: str) -> Column:
    """Value of the last first-pair with ``key`` (case-sensitive), or ``N/A``.

    One fold over the relative names: each whose first pair has ``key``
    replaces the running value, so the last one wins and a stored NULL value
    stays NULL.
    """
    d = as_col(dn)
    folded = F.aggregate(
        d,
        F.lit(NOT_AVAILABLE),
        lambda found, rdn: F.when(F.get(rdn, 0)["key"] == F.lit(key), F.get(rdn, 0)["value"]).otherwise(found),
    )
    return F.when(d.isNull(), F.lit(NOT_AVAILABLE)).otherwise(folded)


def issuer_organization(issuer: Column | str) -> Column:
    return dn_attribute(issuer, ORGANIZATION)


def subject_common_name(subject: Column | str) -> Column:
    return dn_attribute(subject, COMMON_NAME)
