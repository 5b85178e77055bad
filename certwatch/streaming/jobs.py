"""Streaming jobs: endpoint status, expiry alerts, hourly failure counts, dedupe.

Every job runs to the end of the available input (``availableNow``) and can be
started again with the same checkpoint: finished micro-batches are not
re-applied, and the sinks are exactly-once (file sink) or idempotent merges
(``foreachBatch`` into committed tables).
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from certwatch.config import DEFAULT_THRESHOLD_DAYS, AuditSettings
from certwatch.functions.errors import EXPIRED_LABEL, with_error_class
from certwatch.functions.validity import days_until, expiry_status, parse_cert_time
from certwatch.operators.columns import evaluate_once
from certwatch.operators.keys import ENDPOINT, with_endpoint
from certwatch.operators.state import STATE_INPUTS, assessed_state_rows, state_table
from certwatch.sources.store import BatchLog

OBSERVATION_COLUMNS = [
    "hostname",
    "port",
    "observed_at",
    "received_at",
    "attempts",
    "peer_address",
    "serial_number",
    "not_before",
    "not_after",
    "issuer",
    "subject",
    "error",
]
STATUS_COLUMNS = ["hostname", "port", "observed_at", "cert_status", "issue_category", "days_to_expiry"]
# Rows arriving more than this long after they were observed are left out of hourly counts.
LATENESS_MICROS = 6 * 3600 * 1_000_000
# Probes that one task looks through for copies, as long as the session's shuffles have enough parts.
PROBES_PER_TASK = 100_000


@dataclass
class StreamTarget:
    """Where a streaming job keeps its checkpoint and its output table."""

    checkpoint: str
    output: str


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def endpoint_status(spark: SparkSession, stream: DataFrame, target: StreamTarget,
                    threshold_days: int = DEFAULT_THRESHOLD_DAYS) -> DataFrame:
    """Maintain one status row per endpoint; a late row never replaces a newer one.

    A streaming aggregation keeps, per endpoint, the newest observation (by
    observed_at, then received_at; only the columns the status depends on) in
    the state store; each micro-batch's updated endpoints are assessed and
    merged into the status table.
    """
    table = state_table(spark, target.output)
    keyed = with_endpoint(stream.select(*STATE_INPUTS))
    newest = keyed.groupBy(ENDPOINT).agg(
        F.max_by(F.struct(*STATE_INPUTS), F.struct("observed_at", "received_at")).alias("_row")
    )
    settings = AuditSettings(threshold_days=threshold_days)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(assessed_state_rows(batch.select("_row.*"), settings), f"{target.checkpoint}#{batch_id}")

    _run(newest.writeStream.outputMode("update").foreachBatch(merge), target.checkpoint)
    return table.read().select(*STATUS_COLUMNS)


def _day(time: str) -> Column:
    """The UTC day of a time as a number; rows without a time share day 0."""
    return F.coalesce(F.floor(F.unix_seconds(time) / 86400), F.lit(0)).cast("int")


def _hourly_logs(spark: SparkSession, target: StreamTarget) -> tuple[BatchLog, BatchLog, BatchLog]:
    # A new checkpoint reads the log from its start, so its counts are kept apart from earlier ones.
    own = f"{target.output}/{hashlib.sha256(target.checkpoint.encode()).hexdigest()[:16]}"
    return BatchLog(spark, f"{own}/daily-counts", partition="day"), BatchLog(spark, f"{own}/arrivals"), BatchLog(spark, f"{own}/final")


def hourly_failure_counts(spark: SparkSession, stream: DataFrame, target: StreamTarget) -> DataFrame:
    """Failed probes per UTC hour of observed_at and issue category.

    Rows received more than six hours after they were observed are left out.
    Each micro-batch commits its own counts once, and reading sums them, so no
    window is ever written again and none is dropped for a row stamped far ahead.

    A second table gets each window once, when it is final: arrivals come in
    received_at order, so once the newest arrival of any row is six hours past a
    window's end, no included row can still reach it. A batch finishes the windows between
    the newest arrival before it and its own, and reads the counts of those days only. Returned are the counts of
    all windows, final or open.
    """
    counts, arrivals, final = _hourly_logs(spark, target)
    schema = "window_start timestamp, issue_category string, failures bigint, day int"

    def totals(counted: DataFrame) -> DataFrame:
        return counted.groupBy("window_start", "issue_category").agg(F.sum("failures").alias("failures"))

    def add(batch: DataFrame, batch_id: int) -> None:
        lag = F.unix_micros("received_at") - F.unix_micros("observed_at")
        failures = with_error_class(batch.where(F.col("error").isNotNull() & (lag <= F.lit(LATENESS_MICROS))), name="_c")
        hour = F.timestamp_seconds(F.floor(F.unix_seconds("observed_at") / 3600) * 3600)
        counted = failures.groupBy(hour.alias("window_start"), F.col("_c.issue_category").alias("issue_category")).agg(F.count(F.lit(1)).alias("failures"))
        counts.append(counted.withColumn("day", _day("window_start")), batch_id, target.checkpoint)

        # Each batch notes how far arrivals had come before it and after it, in microseconds.
        span = "before bigint, after bigint"
        before = F.lit(arrivals.read(span, last=1).select(F.max("after")).scalar()).cast("long")
        arrived = batch.agg(F.unix_micros(F.max("received_at")).alias("newest"))
        arrivals.append(arrived.select(before.alias("before"), F.greatest(before, "newest").alias("after")), batch_id, target.checkpoint)
        before, after = arrivals.read(span, last=1).first()
        if after is None:
            return
        reach = LATENESS_MICROS + 3600 * 1_000_000
        start = F.unix_micros("window_start")
        closing = (start <= F.lit(after - reach)) & (F.col("day") <= F.lit((after - reach) // 86_400_000_000))
        if before is not None:
            closing &= (start > F.lit(before - reach)) & (F.col("day") >= F.lit((before - reach) // 86_400_000_000))
        final.append(totals(counts.read(schema).where(closing)), batch_id, target.checkpoint)

    _run(stream.select("hostname", "observed_at", "received_at", "error").writeStream.foreachBatch(add), target.checkpoint)
    return totals(counts.read(schema))


def final_hourly_failure_counts(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """The windows :func:`hourly_failure_counts` has written as final, each once."""
    schema = "window_start timestamp, issue_category string, failures bigint"
    return _hourly_logs(spark, target)[2].read(schema)


def dedupe(spark: SparkSession, stream: DataFrame, target: StreamTarget) -> DataFrame:
    """Pass each probe on once, with the received_at of its first arrival.

    A probe is everything but received_at. Each micro-batch loses the probes passed on before, which a
    digest identifies, and is reduced to the first arrival of the others. These are committed once.

    Copies of a probe were observed at the same time. Probes passed on are stored by the day
    they were observed, and a batch is compared with those of its own days only, so
    what it reads does not grow with the log. Rows are dealt once, by ranges of the day, both to find
    copies and to store them.
    """
    content = [c for c in OBSERVATION_COLUMNS if c != "received_at"]
    text = F.to_json(F.struct(*(F.unix_micros(c).alias(c) if c == "observed_at" else F.col(c) for c in content)))
    probe_id = F.sha2(text, 256).alias("probe_id")
    dated = stream.select(*OBSERVATION_COLUMNS, _day("observed_at").alias("day"))
    schema = dated.select(probe_id, "*").schema
    passed = BatchLog(spark, f"{target.output}/by-day", partition="day")
    most_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def pass_on(batch: DataFrame, batch_id: int) -> None:
        parts = min(most_parts, 1 + batch.count() // PROBES_PER_TASK)
        if passed.committed():
            days = [day for (day,) in batch.select("day").distinct().collect()]
            earlier = passed.read(schema).where(F.col("day").isin(days)).select("day", "probe_id")
            batch = batch.select(probe_id, "*").join(earlier, ["day", "probe_id"], "left_anti")
        dealt = batch.withColumn("_share", F.xxhash64(*content)).repartitionByRange(parts, "day", "_share")
        first = dealt.groupBy("day", "_share", *content).agg(F.min("received_at").alias("received_at"))
        passed.append(first.select(probe_id, *OBSERVATION_COLUMNS, "day"), batch_id, target.checkpoint, dealt=True)

    _run(dated.writeStream.foreachBatch(pass_on), target.checkpoint)
    return passed.read(schema).select(*OBSERVATION_COLUMNS)


def expiry_alerts(spark: SparkSession, stream: DataFrame, target: StreamTarget,
                  threshold_days: int = DEFAULT_THRESHOLD_DAYS) -> DataFrame:
    """One alert per certificate found expiring or expired, and one per endpoint failing
    on an expired certificate; the first qualifying arrival raises it, once.

    Each micro-batch is reduced to its first row per alert key with a ``min_by``
    aggregate that Spark combines on the map side (one busy certificate never
    lands whole in one task), keys alerted before are removed with an anti
    join against the alerts table, and the batch's new alerts are committed
    once under its batch id.
    """
    parsed = evaluate_once(stream.where(F.col("error").isNull()), {"_na": parse_cert_time("not_after")})
    na = F.col("_na")
    days = days_until(na, "observed_at")
    status = expiry_status(na, "observed_at", days, threshold_days)
    certificates = parsed.where(na.isNotNull()).select(
        F.lit("certificate").alias("alert_kind"),
        "hostname",
        "port",
        "not_after",
        "received_at",
        F.col("observed_at").alias("alert_at"),
        status.alias("status"),
        days.alias("days_to_expiry"),
    ).where(F.col("status").isin("expiring soon", "expired"))
    failures = with_error_class(stream.where(F.col("error").isNotNull()), name="_c").where(
        F.col("_c.error_label") == EXPIRED_LABEL
    ).select(
        F.lit("expired_failure").alias("alert_kind"),
        "hostname",
        "port",
        F.lit(None).cast("string").alias("not_after"),
        "received_at",
        F.col("observed_at").alias("alert_at"),
        F.lit("expired").alias("status"),
        F.lit(None).cast("int").alias("days_to_expiry"),
    )
    candidates = certificates.unionByName(failures)
    keys = ["alert_kind", "hostname", "port", "not_after"]
    columns = [*keys, "alert_at", "status", "days_to_expiry"]
    alerts = BatchLog(spark, target.output)
    schema = candidates.select(*columns).schema

    def raise_new(batch: DataFrame, batch_id: int) -> None:
        key = F.struct(*keys).alias("_key")
        firsts = batch.groupBy(key).agg(
            F.min_by(F.struct(*columns), F.struct("received_at", "alert_at")).alias("_a")
        )
        raised = alerts.read(schema).select(F.struct(*keys).alias("_key"))
        fresh = firsts.join(raised, "_key", "left_anti").select("_a.*")
        alerts.append(fresh, batch_id, target.checkpoint)

    _run(candidates.writeStream.foreachBatch(raise_new), target.checkpoint)
    return alerts.read(schema)
