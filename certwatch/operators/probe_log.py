"""Analytics over the probe log (one row per probe of an endpoint).

Endpoints are compared exactly with NULL equal to NULL (see ``keys``). Steps
that look at an endpoint's history in time order use
:func:`certwatch.operators.sequence.ordered_scan`, which splits a hot endpoint
over many tasks; steps that pick one row per endpoint use map-side
pre-aggregation.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from certwatch.config import DEFAULT_THRESHOLD_DAYS, AuditSettings
from certwatch.functions.errors import with_error_class
from certwatch.functions.names import issuer_organization, subject_common_name
from certwatch.functions.validity import days_until, parse_cert_time, timestamp_literal, utc_date
from certwatch.operators.assess import assess_columns
from certwatch.operators.columns import evaluate_once
from certwatch.operators.keys import ENDPOINT, endpoint_key, with_endpoint
from certwatch.operators.sequence import (
    DEFAULT_BUCKET_SECONDS,
    DEFAULT_TARGET_BUCKET_ROWS,
    dedupe_probes,
    hot_key_widths,
    latest_per_key,
    ordered_scan,
)

NEWEST_FIRST = ["observed_at", "received_at"]
# Time order of one endpoint's probes. Probes tied on both times are ordered by
# their content (NULLs first: a success before a failure), so results never
# depend on how rows were partitioned.
PROBE_ORDER = ["observed_at", "received_at", "error", "not_before", "not_after"]


def _endpoint_columns() -> list:
    return [F.col(f"{ENDPOINT}.hostname").alias("hostname"), F.col(f"{ENDPOINT}.port").alias("port")]


def latest_observations(observations: DataFrame) -> DataFrame:
    """Each endpoint's newest observation and its number of probes."""
    keyed = with_endpoint(
        observations.select("hostname", "port", "observed_at", "received_at", "attempts", "error", "not_after")
    )
    return latest_per_key(keyed, ENDPOINT, NEWEST_FIRST, [F.count(F.lit(1)).alias("probe_count")])


def latest_successes(observations: DataFrame, *columns: str, parsable_not_after: bool = False) -> DataFrame:
    """Each endpoint's newest observation with a NULL error (optionally a parsable not_after)."""
    ok = observations.where(F.col("error").isNull())
    ok = ok.select("hostname", "port", "observed_at", "received_at", *columns)
    if not parsable_not_after:
        return latest_per_key(with_endpoint(ok), ENDPOINT, NEWEST_FIRST)
    # Rows whose not_after does not parse get no position, so max_by skips them.
    # Filtering them out first would make the optimizer parse every text twice.
    parsed = with_endpoint(ok.withColumn("_not_after", parse_cert_time("not_after")))
    payload = [c for c in parsed.columns if c != ENDPOINT]
    position = F.when(F.col("_not_after").isNotNull(), F.struct(*[F.col(c) for c in NEWEST_FIRST]))
    picked = parsed.groupBy(ENDPOINT).agg(F.max_by(F.struct(*payload), position).alias("_row"))
    return picked.where(F.col("_row").isNotNull()).select("_row.*")


def expiry_calendar(observations: DataFrame, clock: datetime, window_days: int = DEFAULT_THRESHOLD_DAYS) -> DataFrame:
    """Endpoints per UTC expiry date of their latest good certificate, over the coming window."""
    latest = latest_successes(observations, "not_after", parsable_not_after=True)
    first_day = clock.date()
    last_day = (clock + timedelta(days=window_days)).date()
    dates = latest.select(utc_date("_not_after").alias("expiry_date"))
    return (
        dates.where(F.col("expiry_date").between(F.lit(first_day), F.lit(last_day)))
        .groupBy("expiry_date")
        .agg(F.count(F.lit(1)).alias("endpoints"))
    )


def issuer_share(observations: DataFrame) -> DataFrame:
    """Endpoints whose latest success shows each issuer organization, and their share."""
    latest = latest_successes(observations, "issuer")
    per_issuer = (
        latest.select(issuer_organization("issuer").alias("cert_issuer"))
        .groupBy("cert_issuer")
        .agg(F.count(F.lit(1)).alias("endpoints"))
    )
    # One row per issuer reaches this window, so the single partition stays small.
    everyone = F.sum("endpoints").over(Window.partitionBy())
    return per_issuer.withColumn("share", F.col("endpoints") / everyone)


def failure_breakdown(observations: DataFrame) -> DataFrame:
    """Failed probes and distinct endpoints per (issue category, error label)."""
    failed = with_error_class(
        observations.where(F.col("error").isNotNull()).select("hostname", "port", "error"), name="_c"
    ).select(endpoint_key().alias(ENDPOINT), "_c")
    return failed.groupBy(
        F.col("_c.issue_category").alias("issue_category"), F.col("_c.error_label").alias("error_label")
    ).agg(F.count(F.lit(1)).alias("probes"), F.count_distinct(ENDPOINT).alias("endpoints"))


def top_failing_endpoints(observations: DataFrame, k: int = 20) -> DataFrame:
    """Endpoints ranked by failed probes; every endpoint of rank <= k, ties kept.

    The cut is the k-th largest count, found with a distributed top-k; the
    endpoints at or above it are exactly those of rank <= k. Ranks come from a
    table of at most k distinct counts, small enough to broadcast.
    """
    fails = (
        observations.where(F.col("error").isNotNull())
        .groupBy("hostname", "port")
        .agg(F.count(F.lit(1)).alias("failures"))
    )
    cut = fails.orderBy(F.col("failures").desc()).limit(k).agg(F.min("failures")).scalar()
    top = fails.where(F.col("failures") >= cut)
    counts = top.groupBy("failures").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.orderBy(F.col("failures").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("failures", (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + 1).cast("int").alias("rank"))
    return top.join(F.broadcast(ranks), "failures").select("hostname", "port", "failures", "rank")


def probe_success_rate(observations: DataFrame) -> DataFrame:
    """Probes, successes and success rate per endpoint, redeliveries removed."""
    probes = dedupe_probes(observations)
    return (
        probes.groupBy("hostname", "port")
        .agg(F.count(F.lit(1)).alias("probes"), F.count_if(F.col("error").isNull()).alias("successes"))
        .withColumn("success_rate", F.col("successes") / F.col("probes"))
    )


def approx_distinct_endpoints_per_issuer(observations: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct endpoints per issuer organization."""
    ok = observations.where(F.col("error").isNull()).select(
        issuer_organization("issuer").alias("cert_issuer"), F.xxhash64("hostname", "port").alias("_ep")
    )
    return ok.groupBy("cert_issuer").agg(
        F.approx_count_distinct("_ep", relative_sd).cast("double").alias("endpoints_estimate")
    )


def approx_days_to_expiry_quantiles(observations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of days left per issuer, over all good probes."""
    ok = evaluate_once(observations.where(F.col("error").isNull()), {"_na": parse_cert_time("not_after")})
    days = ok.where(F.col("_na").isNotNull()).select(
        issuer_organization("issuer").alias("cert_issuer"), days_until("_na", "observed_at").alias("_days")
    )
    q = F.percentile_approx("_days", [0.5, 0.9, 0.99], accuracy)
    agg = days.groupBy("cert_issuer").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return agg.select(
        "cert_issuer",
        "rows",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def _history(observations: DataFrame) -> DataFrame:
    return with_endpoint(dedupe_probes(observations))


def _widths(observations: DataFrame) -> DataFrame:
    """Bucket widths for busy endpoints, from a three-column scan of the raw log."""
    narrow = with_endpoint(observations.select("hostname", "port", "observed_at"))
    return hot_key_widths(narrow, ENDPOINT, "observed_at", DEFAULT_BUCKET_SECONDS, DEFAULT_TARGET_BUCKET_ROWS)


def status_transitions(observations: DataFrame, threshold_days: int = DEFAULT_THRESHOLD_DAYS) -> DataFrame:
    """Each change of an endpoint's assessed status between consecutive probes."""
    assessed = assess_columns(_history(observations), AuditSettings(threshold_days=threshold_days))
    rows = assessed.select(ENDPOINT, *PROBE_ORDER, "cert_status")
    scanned = ordered_scan(rows, ENDPOINT, PROBE_ORDER, ["cert_status"], widths=_widths(observations))
    changed = scanned.where(F.col("_prev").isNotNull() & (F.col("_prev.cert_status") != F.col("cert_status")))
    return changed.select(
        *_endpoint_columns(),
        "observed_at",
        F.col("_prev.cert_status").alias("from_status"),
        F.col("cert_status").alias("to_status"),
    )


def _good_certificates(observations: DataFrame) -> DataFrame:
    """Endpoint, order and parsed expiry (``_na``) of every good probe whose expiry parses."""
    ok = _history(observations).where(F.col("error").isNull())
    ok = evaluate_once(ok.select(ENDPOINT, *PROBE_ORDER), {"_na": parse_cert_time("not_after")})
    return ok.where(F.col("_na").isNotNull())


def renewal_events(observations: DataFrame) -> DataFrame:
    """Probes whose certificate expires later than the endpoint's previous good certificate."""
    scanned = ordered_scan(_good_certificates(observations), ENDPOINT, PROBE_ORDER, ["_na"], widths=_widths(observations))
    renewed = scanned.where(F.col("_prev").isNotNull() & (F.col("_na") > F.col("_prev._na")))
    return renewed.select(
        *_endpoint_columns(),
        "observed_at",
        F.col("_prev._na").alias("old_not_after"),
        F.col("_na").alias("new_not_after"),
        days_until(F.col("_prev._na"), F.col("observed_at")).alias("days_left"),
    )


def renewal_forecast(observations: DataFrame, clock: datetime) -> DataFrame:
    """When each endpoint should renew next, judged by the latest it ever renewed before.

    A renewal that was rolled back doesn't count: a later good probe shows a certificate that
    expires no later than the replaced one. ``usual_days_left`` is the least that was left
    of a certificate when it was renewed. An endpoint that has less left now is ``overdue``.
    """
    scanned = ordered_scan(
        _good_certificates(observations), ENDPOINT, PROBE_ORDER, ["_na"], widths=_widths(observations), later_minimum={"_lowest": F.col("_na")}
    )
    old = F.col("_prev._na")
    lasting = (F.col("_na") > old) & (F.col("_lowest").isNull() | (F.col("_lowest") > old))
    endpoints = scanned.groupBy(ENDPOINT).agg(
        F.count_if(lasting).alias("renewals"),
        F.min(F.when(lasting, days_until(old, F.col("observed_at")))).alias("usual_days_left"),
        F.max_by("_na", F.struct(*PROBE_ORDER)).alias("not_after"),
    )
    days_left = days_until("not_after", timestamp_literal(clock))
    ahead = days_left - F.col("usual_days_left")
    return endpoints.where("renewals > 0").select(
        *_endpoint_columns(), "renewals", "usual_days_left", "not_after", days_left.alias("days_left"), ahead.alias("days_to_renewal"), (ahead < 0).alias("overdue")
    )


def issuer_changes(observations: DataFrame) -> DataFrame:
    """Each change of issuer organization between an endpoint's consecutive good probes."""
    ok = _history(observations).where(F.col("error").isNull())
    ok = ok.select(ENDPOINT, *PROBE_ORDER, issuer_organization("issuer").alias("cert_issuer"))
    scanned = ordered_scan(
        ok, ENDPOINT, [*PROBE_ORDER, "cert_issuer"], ["cert_issuer"], widths=_widths(observations)
    )
    changed = scanned.where(
        F.col("_prev").isNotNull() & ~F.col("cert_issuer").eqNullSafe(F.col("_prev.cert_issuer"))
    )
    return changed.select(
        *_endpoint_columns(),
        "observed_at",
        F.col("_prev.cert_issuer").alias("old_issuer"),
        F.col("cert_issuer").alias("new_issuer"),
    )


def failure_episodes(observations: DataFrame) -> DataFrame:
    """Maximal runs of consecutive failed probes per endpoint.

    Every failure carries the number of successes before it; failures of one
    episode share that number, so an episode is a group of (endpoint, number),
    aggregated with map-side combining even when one outage is huge.
    """
    rows = _history(observations).select(
        ENDPOINT, "hostname", *PROBE_ORDER, F.col("error").isNotNull().alias("_fail")
    )
    scanned = ordered_scan(
        rows,
        ENDPOINT,
        PROBE_ORDER,
        ["observed_at", "_fail"],
        widths=_widths(observations),
        running={"_succ": ~F.col("_fail")},
    )
    failures = with_error_class(scanned.where(F.col("_fail")), name="_c").withColumns(
        {
            "_label": F.col("_c.error_label"),
            "_ends": F.col("_next").isNull() | ~F.col("_next._fail"),
        }
    )
    episodes = failures.groupBy(ENDPOINT, "_succ").agg(
        F.min("observed_at").alias("started_at"),
        F.max("observed_at").alias("last_failed_at"),
        F.count(F.lit(1)).alias("probes"),
        F.max(F.when(F.col("_ends") & F.col("_next").isNotNull(), F.col("_next.observed_at"))).alias("recovered_at"),
        F.max_by("_label", F.struct("_ends", *PROBE_ORDER)).alias("last_label"),
    )
    return episodes.select(
        *_endpoint_columns(), "started_at", "last_failed_at", "probes", "recovered_at", "last_label"
    )


# Longest certificate validity, in days, that public TLS certificates may have.
MAX_PUBLIC_LIFETIME_DAYS = 398


def certificate_lifetimes(observations: DataFrame, max_days: int = MAX_PUBLIC_LIFETIME_DAYS) -> DataFrame:
    """Per issuer organization: distinct certificates seen, endpoints presenting them,
    their shortest and longest validity in whole days, and how many exceed ``max_days``.

    A certificate is identified by issuer, serial number and both validity bounds.
    """
    ok = evaluate_once(
        observations.where(F.col("error").isNull()).select("hostname", "port", "serial_number", "issuer", "not_before", "not_after"),
        {
            "cert_issuer": issuer_organization("issuer"),
            "_nb": parse_cert_time("not_before"),
            "_na": parse_cert_time("not_after"),
        },
    )
    ok = ok.where(F.col("_nb").isNotNull() & F.col("_na").isNotNull())
    rows = ok.select(
        "cert_issuer",
        F.struct("serial_number", "_nb", "_na").alias("_cert"),
        endpoint_key().alias(ENDPOINT),
        days_until("_na", "_nb").alias("_days"),
    ).distinct()
    # Probes of one endpoint that show the same certificate are one row before the distinct counts, which
    # multiply their input. One aggregate: the lifetime is a function of the certificate, so its
    # extremes over rows equal those over distinct certificates.
    return rows.groupBy("cert_issuer").agg(
        F.count_distinct("_cert").alias("certificates"),
        F.count_distinct(ENDPOINT).alias("endpoints"),
        F.min("_days").alias("min_lifetime_days"),
        F.max("_days").alias("max_lifetime_days"),
        F.count_distinct(F.when(F.col("_days") > F.lit(max_days), F.col("_cert"))).alias("long_lived"),
    )


def stale_endpoints(observations: DataFrame, clock: datetime, max_age_hours: int = 24) -> DataFrame:
    """Endpoints whose newest probe is more than ``max_age_hours`` before the clock."""
    latest = observations.groupBy("hostname", "port").agg(F.max("observed_at").alias("last_observed_at"))
    age = F.unix_micros(timestamp_literal(clock)) - F.unix_micros("last_observed_at")
    hours = F.floor(age / F.lit(3_600_000_000)).cast("long")
    return latest.where(age > F.lit(max_age_hours * 3_600_000_000)).select(
        "hostname", "port", "last_observed_at", hours.alias("hours_since")
    )


def hostname_mismatches(observations: DataFrame) -> DataFrame:
    """Endpoints whose latest successful probe shows a subject common name that does
    not cover the probed hostname.

    The handshake verifies names against the alternative names too, so these
    probes succeeded; the report finds certificates whose main name no longer
    describes the endpoint. Names compare case-insensitively; ``*.rest`` covers
    exactly one extra leading label of ``rest``; a subject without a common
    name is listed with ``N/A``.
    """
    latest = latest_successes(observations, "subject")
    named = latest.select(
        "hostname", "port", "observed_at", subject_common_name("subject").alias("cert_subject")
    )
    host, name = F.lower(F.col("hostname")), F.lower(F.col("cert_subject"))
    # Everything after the hostname's first label; empty when it has only one label.
    parent = F.regexp_extract(host, r"(?s)\A[^.]+\.(.+)\z", 1)
    wildcard = name.startswith("*.") & (parent != "") & (parent == F.substring(name, 3, 1 << 20))
    covered = (host == name) | wildcard
    return named.where(~F.coalesce(covered, F.lit(False)))
