"""Checks of the endpoint inventory and of its coverage by the probe log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from certwatch.functions.hostname import is_valid_hostname, repaired_hostname
from certwatch.operators.columns import evaluate_once
from certwatch.operators.keys import ENDPOINT, endpoint_key, with_endpoint

# Quarantine reasons, tested in this order; the first that holds is given.
QUARANTINE_REASONS = ["null_hostname", "invalid_hostname", "null_port", "port_out_of_range"]
LOWEST_PORT, HIGHEST_PORT = 1, 65535


def quarantine_rules() -> list:
    """(reason, failing condition) pairs in test order."""
    return list(
        zip(
            QUARANTINE_REASONS,
            [
                F.col("hostname").isNull() | (F.col("hostname") == ""),
                ~is_valid_hostname("hostname"),
                F.col("port").isNull(),
                (F.col("port") < LOWEST_PORT) | (F.col("port") > HIGHEST_PORT),
            ],
        )
    )


def duplicate_entries(endpoints: DataFrame) -> DataFrame:
    """Endpoints listed more than once: listings, distinct owners and exact copies."""
    whole_row = F.struct(*[F.col(c) for c in endpoints.columns])
    return (
        endpoints.groupBy("hostname", "port")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_distinct("owner").alias("owners"),
            F.count_distinct(whole_row).alias("_distinct_rows"),
        )
        .where(F.col("listings") >= 2)
        .select("hostname", "port", "listings", "owners", (F.col("listings") - F.col("_distinct_rows")).alias("exact_copies"))
    )


def quarantine(endpoints: DataFrame) -> DataFrame:
    """Every inventory row with status accepted or quarantined and the first failing reason."""
    reason = None
    for name, failing in quarantine_rules():
        reason = F.when(failing, F.lit(name)) if reason is None else reason.when(failing, F.lit(name))
    tagged = endpoints.withColumn("reason", reason)
    return tagged.select(
        *endpoints.columns,
        F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantined")).alias("status"),
        "reason",
    )


def repaired_entries(endpoints: DataFrame) -> DataFrame:
    """The inventory with repaired names (``_name``) and whether an entry can be probed at all (``_usable``)."""
    repaired = evaluate_once(endpoints, {"_name": repaired_hostname("hostname", "port")})
    usable = (F.col("_name") != "") & F.col("port").between(LOWEST_PORT, HIGHEST_PORT)
    return repaired.withColumn("_usable", F.coalesce(usable, F.lit(False)))


def merged_entries(repaired: DataFrame) -> DataFrame:
    """One row per endpoint of the usable entries: its owners, number of listings and first listing."""
    return repaired.where("_usable").groupBy(F.col("_name").alias("hostname"), "port").agg(
        F.array_sort(F.collect_set("owner")).alias("owners"), F.count(F.lit(1)).alias("listings"), F.min("added_at").alias("first_added_at")
    )


def never_observed(endpoints: DataFrame, observations: DataFrame) -> DataFrame:
    """Distinct listed endpoints with no observation at all."""
    listed = endpoints.select(endpoint_key().alias(ENDPOINT)).distinct()
    seen = observations.select(endpoint_key().alias(ENDPOINT)).distinct()
    missing = listed.join(seen, ENDPOINT, "left_anti")
    return missing.select(F.col(f"{ENDPOINT}.hostname").alias("hostname"), F.col(f"{ENDPOINT}.port").alias("port"))


def unlisted_observed(endpoints: DataFrame, observations: DataFrame) -> DataFrame:
    """Probed endpoints absent from the inventory, with their number of probes."""
    probed = with_endpoint(observations.select("hostname", "port")).groupBy(ENDPOINT).agg(
        F.count(F.lit(1)).alias("probes")
    )
    listed = endpoints.select(endpoint_key().alias(ENDPOINT)).distinct()
    extra = probed.join(listed, ENDPOINT, "left_anti")
    return extra.select(
        F.col(f"{ENDPOINT}.hostname").alias("hostname"), F.col(f"{ENDPOINT}.port").alias("port"), "probes"
    )
