"""Audit runs that were never stored, rebuilt from the probe log.

A run at some time would have judged each endpoint by its latest observation up to then. So an observation
holds from its own time to the endpoint's next one. The log is reduced once to the latest observation of each
endpoint before each run, combined on the map side, so that a busy endpoint is spread over all tasks.
Each of these then fans out to the runs up to the next one.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from certwatch.config import DEFAULT_THRESHOLD_DAYS, RESULT_COLUMNS, AuditSettings
from certwatch.functions._util import floor_div
from certwatch.functions.validity import timestamp_literal
from certwatch.operators.assess import assess_columns
from certwatch.operators.keys import ENDPOINT, with_endpoint
from certwatch.operators.probe_log import PROBE_ORDER


@dataclass(frozen=True)
class RunSchedule:
    """``count`` runs, the first at ``first`` (with a time zone) and one ``every`` so often."""

    first: datetime
    count: int
    every: timedelta = timedelta(days=1)

    def times(self) -> list[datetime]:
        return [self.first + number * self.every for number in range(self.count)]

    def stamps(self) -> list[str]:
        """The run stamps, in the schedule's time zone."""
        return [f"{time:%Y-%m-%d %H:%M:%S}" for time in self.times()]

    def next_run(self, observed_at: str) -> Column:
        """Number of the first run at or after a time; ``count`` or more if there is none."""
        waited = F.unix_micros(timestamp_literal(self.first)) - F.unix_micros(observed_at)
        return F.greatest(F.lit(0).cast("long"), -floor_div(waited, self.every // timedelta(microseconds=1)))


def known_at_runs(observations: DataFrame, schedule: RunSchedule) -> DataFrame:
    """For each run (``_run``, from 0) the latest observation of every endpoint that had been observed by then.

    Observations of one endpoint are ordered by time, arrival and content; late arrivals count from when they were observed.
    """
    kept = ["hostname", "port", "observed_at", "received_at", "not_before", "not_after", "issuer", "subject", "error"]
    numbered = with_endpoint(observations.select(*kept)).withColumn("_run", schedule.next_run("observed_at")).where(F.col("_run") < schedule.count)
    latest = numbered.groupBy(ENDPOINT, "_run").agg(F.max_by(F.struct(*kept), F.struct(*PROBE_ORDER)).alias("_seen"))
    # At most one row for each run is left of an endpoint.
    until = F.coalesce(F.lead("_run").over(Window.partitionBy(ENDPOINT).orderBy("_run")), F.lit(schedule.count).cast("long"))
    return latest.withColumn("_until", until).select("_seen.*", F.explode(F.sequence("_run", F.col("_until") - 1)).alias("_run"))


def backfilled_runs(observations: DataFrame, schedule: RunSchedule, threshold_days: int = DEFAULT_THRESHOLD_DAYS) -> DataFrame:
    """The results that each run of the schedule would have stored, judged at the run's time."""
    known = known_at_runs(observations, schedule)
    at_run = lambda values: F.get(F.array(*values), F.col("_run").cast("int"))
    judged = assess_columns(known.withColumn("observed_at", at_run(map(timestamp_literal, schedule.times()))), AuditSettings(threshold_days=threshold_days))
    return judged.withColumn("run_date", at_run(map(F.lit, schedule.stamps()))).select(*RESULT_COLUMNS)
