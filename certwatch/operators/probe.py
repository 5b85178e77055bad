"""Probing endpoints: one observation per inventory row.

Two transports give the same observation rows:

* :class:`RecordedResponses` replays handshake responses recorded earlier. The
  replay is relational: responses are folded to one row per endpoint (map-side
  partial aggregation absorbs copies) and joined to the inventory on the
  NULL-safe endpoint key, so the plan is one shuffle join and native columns.
* :class:`certwatch.operators.tls.LiveTls` opens real TLS connections from
  executors (see that module).

Attempt semantics are the same for both: attempt 1 first, each further attempt
only after a failure, the first attempt without an error wins, and when all
fail the last attempt's error is kept as data; the job never fails on a probe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from certwatch.config import DEFAULT_ATTEMPTS, OBSERVATION_SCHEMA
from certwatch.operators.keys import ENDPOINT, with_endpoint

NO_RESPONSE = "no response recorded"
_RESPONSE_FIELDS = ["responded_at", "not_before", "not_after", "issuer", "subject", "error"]
_CERT_FIELDS = ["not_before", "not_after", "issuer", "subject"]


def scan_hosts(endpoints: DataFrame) -> DataFrame:
    """The inventory as (hostname, port): nothing trimmed, defaulted or dropped."""
    return endpoints.select("hostname", "port")


class RecordedResponses:
    """Transport that answers each attempt from a table of recorded responses.

    ``handshakes`` holds hostname, port, attempt, responded_at, not_before,
    not_after, issuer, subject and error. Rows equal on (hostname, port,
    attempt) are copies and count once; an attempt with no row fails with
    ``no response recorded``.
    """

    def __init__(self, handshakes: DataFrame, attempts: int = DEFAULT_ATTEMPTS):
        self.handshakes = handshakes
        self.attempts = attempts

    def responses(self) -> DataFrame:
        """One row per endpoint with a struct column ``_a<i>`` per attempt."""
        response = F.struct(*[F.col(c) for c in _RESPONSE_FIELDS])
        per_attempt = [
            F.first(F.when(F.col("attempt") == i, response), ignorenulls=True).alias(f"_a{i}")
            for i in range(1, self.attempts + 1)
        ]
        return with_endpoint(self.handshakes).groupBy(ENDPOINT).agg(*per_attempt)

    def attempt_outcomes(self, hosts: DataFrame) -> DataFrame:
        """Inventory rows joined with their per-attempt responses."""
        keyed = with_endpoint(hosts.select("hostname", "port"))
        return keyed.join(self.responses(), ENDPOINT, "left")

    def observations(self, outcomes: DataFrame) -> DataFrame:
        """One observation per row of :meth:`attempt_outcomes`."""
        cols = _outcome_columns(self.attempts)
        return outcomes.select("hostname", "port", *[cols[f.name].alias(f.name) for f in OBSERVATION_SCHEMA.fields[2:]])


def _ok(a: Column) -> Column:
    return a.isNotNull() & a["error"].isNull()


def _error_text(a: Column) -> Column:
    return F.when(a.isNull(), F.lit(NO_RESPONSE)).otherwise(a["error"])


def _outcome_columns(attempts: int) -> dict[str, Column]:
    tries = [F.col(f"_a{i}") for i in range(1, attempts + 1)]
    oks = [_ok(a) for a in tries]
    any_ok = oks[0]
    for ok in oks[1:]:
        any_ok = any_ok | ok

    def first_success(pick) -> Column:
        chain = F.when(oks[0], pick(tries[0]))
        for ok, a in zip(oks[1:], tries[1:]):
            chain = chain.when(ok, pick(a))
        return chain

    attempts_made = F.when(oks[0], F.lit(1))
    for i, ok in enumerate(oks[1:-1], start=2):
        attempts_made = attempts_made.when(ok, F.lit(i))
    attempts_made = attempts_made.otherwise(F.lit(attempts))

    observed = first_success(lambda a: a["responded_at"]).otherwise(tries[-1]["responded_at"])
    cols = {
        "observed_at": observed,
        "attempts": attempts_made,
        **{c: first_success(lambda a, c=c: a[c]) for c in _CERT_FIELDS},
        "error": F.when(~any_ok, _error_text(tries[-1])),
        "first_error": F.when(~oks[0], _error_text(tries[0])),
    }
    return cols


def probe_endpoints(hosts: DataFrame, transport) -> DataFrame:
    """One observation per inventory row, duplicates and NULLs kept."""
    if isinstance(transport, RecordedResponses):
        return transport.observations(transport.attempt_outcomes(hosts))
    return transport.probe(hosts)


def probe_retry(hosts: DataFrame, transport: RecordedResponses) -> DataFrame:
    """Per inventory row: attempt 1's error, attempts made, and the error kept."""
    cols = _outcome_columns(transport.attempts)
    joined = transport.attempt_outcomes(hosts)
    return joined.select(
        "hostname",
        "port",
        cols["first_error"].alias("first_error"),
        cols["attempts"].alias("attempts"),
        cols["error"].alias("error"),
    )
