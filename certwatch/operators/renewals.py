"""Work that certificate renewals leave: what to renew next, and where a renewed certificate has not arrived."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from certwatch.config import DEFAULT_THRESHOLD_DAYS
from certwatch.functions.names import issuer_organization
from certwatch.functions.validity import days_until, parse_cert_time, timestamp_literal
from certwatch.operators.keys import ENDPOINT, endpoint_key

CERTIFICATE = ["cert_issuer", "serial_number", "not_after"]


def renewal_worklist(observations: DataFrame, endpoints: DataFrame, clock: datetime, within_days: int = DEFAULT_THRESHOLD_DAYS) -> DataFrame:
    """Each certificate in use that expires within so many days or has expired, with the endpoints that use it and their owners.

    An endpoint uses the certificate of its latest good probe, picked with map-side combining. Only certificates
    that are due meet the inventory.
    """
    probe = F.struct("observed_at", parse_cert_time("not_after").alias("not_after"), "serial_number", issuer_organization("issuer").alias("cert_issuer"))
    good = observations.where("error IS NULL").select(endpoint_key().alias(ENDPOINT), probe.alias("_probe"))
    latest = good.groupBy(ENDPOINT).agg(F.max(F.when(F.col("_probe.not_after").isNotNull(), F.col("_probe"))).alias("_probe"))
    due = latest.select(ENDPOINT, *(f"_probe.{name}" for name in CERTIFICATE)).withColumn("days_left", days_until("not_after", timestamp_literal(clock))).where(F.col("days_left") <= within_days)
    owners = endpoints.where("owner IS NOT NULL").select(endpoint_key().alias(ENDPOINT), "owner").distinct()
    return due.join(owners, ENDPOINT, "left").groupBy(*CERTIFICATE, "days_left").agg(
        F.array_sort(F.collect_set(ENDPOINT)).alias("endpoints"), F.array_sort(F.collect_set("owner")).alias("owners")
    )


def renewal_rollout(observations: DataFrame) -> DataFrame:
    """For endpoints with several certificates, whether each address behind them presents the newest one.

    The log is first reduced to one row for each certificate at each address, so that a busy endpoint is spread over all tasks.
    """
    certificate = F.struct("serial_number", issuer_organization("issuer").alias("cert_issuer"))
    good = observations.where("error IS NULL").select(endpoint_key().alias(ENDPOINT), "peer_address", certificate.alias("_certificate"), "observed_at")
    presented = good.groupBy(ENDPOINT, "peer_address", "_certificate").agg(F.min("observed_at").alias("_first"), F.max("observed_at").alias("_last"))
    starts = presented.groupBy(ENDPOINT, "_certificate").agg(F.min("_first").alias("_start"))
    newest = starts.groupBy(ENDPOINT).agg(F.max(F.struct("_start", "_certificate")).alias("_newest"), F.count("*").alias("_certificates")).where("_certificates > 1")
    at_addresses = presented.join(newest, ENDPOINT).groupBy(ENDPOINT, "peer_address", "_newest").agg(
        F.max("_last").alias("last_seen_at"), F.max(F.when(F.col("_certificate") == F.col("_newest._certificate"), F.col("_last"))).alias("_renewed_at")
    )
    since = F.col("_newest._start")
    state = F.when(F.col("_renewed_at") == F.col("last_seen_at"), "renewed").when(F.col("last_seen_at") >= since, "old").otherwise("not seen since")
    return at_addresses.select(f"{ENDPOINT}.hostname", f"{ENDPOINT}.port", "peer_address", since.alias("new_since"), "last_seen_at", state.alias("state"))
