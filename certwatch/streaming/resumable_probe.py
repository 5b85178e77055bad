"""A probe run that can be stopped and restarted without losing or repeating rows.

The run is two exactly-once streaming queries that share one folder:

1. *Stage*: the inventory is copied once into files of some 20,000 endpoints, at
   least eight, or into ``slices`` files if that is given (a file sink, so a stop during staging leaves no visible partial copy). Recorded
   responses are joined to it here, once for the whole run, so each slice
   holds those of its own endpoints and reads no others.
2. *Probe*: the staged files are read one per micro-batch, probed and written
   by a file sink. The sink's log is the durable record of finished slices; a
   restart skips committed slices and redoes only the one that was running.

When the probe query has consumed every staged file, a completion entry is
committed. The output folder is one Parquet table holding exactly one
observation per inventory row.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from certwatch.operators.keys import ENDPOINT
from certwatch.operators.probe import RecordedResponses, probe_endpoints
from certwatch.sources.store import CommitLog

COMPLETE = "complete"
#: What a stop may repeat; fewer endpoints make a slice only in small inventories.
ENDPOINTS_PER_SLICE = 20_000
LEAST_SLICES = 8


class ResumableProbe:
    def __init__(self, spark: SparkSession, folder: str, slices: int | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.slices = slices
        self.log = CommitLog(spark, self.folder)
        self.staged = f"{self.folder}/staged"
        self.output = f"{self.folder}/observations"

    def is_complete(self) -> bool:
        return any(e.kind == COMPLETE for e in self.log.entries())

    def _stage(self, inventory: str, transport) -> None:
        endpoints = self.spark.read.parquet(inventory)
        slices = self.slices or max(LEAST_SLICES, endpoints.count() // ENDPOINTS_PER_SLICE)
        hosts = self.spark.readStream.schema(endpoints.schema).parquet(inventory).select("hostname", "port")
        if isinstance(transport, RecordedResponses):
            hosts = transport.attempt_outcomes(hosts).drop(ENDPOINT)
        query = (
            hosts.repartition(slices)
            .writeStream.format("parquet")
            .option("path", self.staged)
            .option("checkpointLocation", f"{self.folder}/checkpoints/stage")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def _probe(self, transport, slice_budget: int | None) -> bool:
        schema = self.spark.read.parquet(self.staged).schema
        staged = self.spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(self.staged)
        recorded = isinstance(transport, RecordedResponses)
        observed = transport.observations(staged) if recorded else probe_endpoints(staged, transport)
        writer = (
            observed.writeStream.format("parquet")
            .option("path", self.output)
            .option("checkpointLocation", f"{self.folder}/checkpoints/probe")
        )
        if slice_budget is None:
            writer.trigger(availableNow=True).start().awaitTermination()
            return True
        query = writer.trigger(processingTime="0 seconds").start()
        try:
            while True:
                finished = [p for p in query.recentProgress if p["numInputRows"] > 0]
                if len(finished) >= slice_budget or query.exception() is not None:
                    return False
                time.sleep(0.2)
        finally:
            query.stop()

    def run(self, inventory: str, transport, slice_budget: int | None = None) -> DataFrame | None:
        """Probe every inventory row once; ``inventory`` is a folder or a pattern of names. Returns the output, or None when stopped
        early because ``slice_budget`` slices were done in this call."""
        if not self.is_complete():
            self._stage(inventory, transport)
            if not self._probe(transport, slice_budget):
                return None
            self.log.append(self.output, COMPLETE)
        return self.spark.read.parquet(self.output)
