"""The audit's hostname rule.

A name is well formed when, ignoring one final line feed, it is 1 to 253
characters long and is a sequence of dot-separated labels of 1 to 63 ASCII
letters, digits or hyphens that neither start nor end with a hyphen. NULL and
empty names are not well formed. IPv4 text and single labels pass; IPv6,
wildcards, underscores, a trailing dot and non-ASCII fail.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from certwatch.functions._util import as_col

# One DNS label: 1-63 ASCII letters, digits or hyphens, no hyphen at either end.
LABEL_PATTERN = r"[A-Za-z0-9](?:[A-Za-z0-9-]{0,61}[A-Za-z0-9])?"
# A whole name: labels joined by single dots, optionally followed by one line feed.
# \A and \z anchor at the very ends, so a carriage return never slips through.
HOSTNAME_PATTERN = rf"\A{LABEL_PATTERN}(?:\.{LABEL_PATTERN})*\n?\z"
MAX_HOSTNAME_LENGTH = 253


def is_valid_hostname(hostname: Column | str) -> Column:
    """True when ``hostname`` is well formed; never NULL."""
    h = as_col(hostname)
    body_length = F.length(F.regexp_replace(h, r"\n\z", ""))
    # The pattern recurses once for each label, so it must never see a name of any length.
    short = F.length(h) <= MAX_HOSTNAME_LENGTH + 1
    return F.when(short, h.rlike(HOSTNAME_PATTERN) & (body_length <= MAX_HOSTNAME_LENGTH)).otherwise(F.lit(False))


# What a typed name may have around it: white space and a scheme in front, white space and dots behind.
TYPED_BEFORE = r"\A(?:https://|[ \t\n\r])+"
TYPED_AFTER = r"[. \t\n\r]+\z"


def repaired_hostname(hostname: Column | str, port: Column | str) -> Column:
    """A hand-typed name as it was meant.

    A to Z become lower case. White space at both ends, a leading ``https://``, a trailing dot, and a trailing
    colon with the row's own port go, again and again until none is left. The port stays
    if the name has another colon, as in an IPv6 address.

    That takes no loop: what goes in front never uncovers anything behind. A port can go only once, since it takes the only
    colon with it, so the rest of the end is cut before and after it.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    name = F.regexp_replace(F.regexp_replace(F.translate(as_col(hostname), upper, lower), TYPED_BEFORE, ""), TYPED_AFTER, "")
    own_port = F.concat(F.lit(":"), as_col(port).cast("string"))
    only_colon = F.length(name) - F.length(F.replace(name, F.lit(":"), F.lit(""))) == 1
    without_port = F.left(name, F.length(name) - F.length(own_port))
    return F.when(F.endswith(name, own_port) & only_colon, F.regexp_replace(without_port, TYPED_AFTER, "")).otherwise(name)
