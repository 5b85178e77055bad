"""Current state per endpoint, merged batch by batch.

A merge appends the newest row of each endpoint in the batch (greatest
observed_at, then received_at), and reading keeps the newest of all. The state
does not depend on the order of batches: merging a batch twice, or an old row
late, changes nothing. What a merge writes depends on the batch, not on the fleet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certwatch.config import DN_TYPE, AuditSettings
from certwatch.operators.assess import assess_columns
from certwatch.operators.keys import ENDPOINT, with_endpoint
from certwatch.operators.sequence import latest_per_key
from certwatch.sources.store import KeyedLog

STATE_COLUMNS = [
    "hostname",
    "port",
    "observed_at",
    "received_at",
    "cert_status",
    "issue_category",
    "days_to_expiry",
    "valid_to",
]


# The observation columns a state row depends on; names of issuer and subject are not kept.
STATE_INPUTS = ["hostname", "port", "observed_at", "received_at", "not_before", "not_after", "error"]


def assessed_state_rows(observations: DataFrame, settings: AuditSettings = AuditSettings()) -> DataFrame:
    """Observations reduced to state rows, each judged at its own observed_at.

    Only :data:`STATE_INPUTS` are read; the distinguished names, which no state
    column uses, enter the assessment as typed NULLs so they are never shuffled.
    """
    narrow = observations.select(*STATE_INPUTS).withColumns(
        {"issuer": F.lit(None).cast(DN_TYPE), "subject": F.lit(None).cast(DN_TYPE)}
    )
    return assess_columns(narrow, settings).select(*STATE_COLUMNS)


def newest(rows: DataFrame) -> DataFrame:
    return latest_per_key(with_endpoint(rows), ENDPOINT, ["observed_at", "received_at"])


def state_table(spark: SparkSession, root: str) -> KeyedLog:
    """The state table under ``root``, with one row per endpoint."""
    return KeyedLog(spark, root, newest)


def batch_ids(observations: DataFrame, batch_seconds: int) -> list[int]:
    """Arrival batches of the probe log, in received_at order (a short list of ids)."""
    ids = observations.select(
        F.floor(F.unix_seconds("received_at") / F.lit(batch_seconds)).alias("b")
    ).distinct()
    return sorted(r.b for r in ids.collect())


def in_batch(observations: DataFrame, batch: int, batch_seconds: int) -> DataFrame:
    """The rows of one arrival batch, as a range of received_at that the scan can skip row groups by."""
    start, end = (F.timestamp_seconds(F.lit(b * batch_seconds)) for b in (batch, batch + 1))
    return observations.where((F.col("received_at") >= start) & (F.col("received_at") < end))
