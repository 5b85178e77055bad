"""Results tables that change only by atomic commits.

A table is a folder holding data folders written by ordinary Spark jobs and a
commit log under ``_log``. One job writes to a table at a time. A data folder
becomes part of the table only when a log entry naming it is appended, and the
entry is itself written by a Spark job, so a job stopped half way leaves
nothing visible. Nothing is ever deleted:

* :class:`SnapshotTable` - each write replaces the table's rows and schema
  (the latest committed version is the table).
* :class:`RunHistory` - each write adds one or more whole runs; a run written
  again replaces its earlier rows as a whole.
* :class:`BatchLog` - each streaming micro-batch appends its rows at most once.
* :class:`KeyedLog` - each write adds the newest rows of some keys; reading keeps one row for each key.

The log holds one small row per commit, so reading it to the driver is cheap;
it grows by one file per commit.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "seq long, path string, kind string, tag string, committed_at timestamp"


def work_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    On a cluster the setting must name a folder every executor can reach. Only a
    local-mode session without the setting gets a fresh folder of its own, since
    there the local disk is the shared disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


class CommitLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_log"

    def entries(self) -> list:
        try:
            rows = self.spark.read.schema(LOG_SCHEMA).json(self.log_path).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted(rows, key=lambda r: (r.seq, r.path))

    def new_data_path(self) -> str:
        return f"{self.root}/data-{uuid.uuid4().hex}"

    def append(self, path: str, kind: str, tag: str | None = None) -> None:
        """Commit one entry after all earlier ones, whatever this machine's clock says."""
        now = datetime.now(timezone.utc)
        seq = max((e.seq for e in self.entries()), default=0) + 1
        entry = self.spark.createDataFrame([(seq, path, kind, tag, now)], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").json(self.log_path)


class SnapshotTable:
    """A table whose every write replaces rows and schema.

    ``format="parquet"`` (the default) keeps committed versions as described
    above. ``format="delta"`` hands the overwrite to Delta Lake, which is atomic
    on its own, for sessions that have it installed.
    """

    def __init__(self, spark: SparkSession, root: str, format: str = "parquet"):
        self.spark = spark
        self.log = CommitLog(spark, root)
        self.format = format

    def _delta_write(self, df: DataFrame, partition_by: list[str] | None) -> DataFrame:
        writer = df.write.format("delta").mode("overwrite").option("overwriteSchema", "true")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self.log.root)
        return self.spark.read.format("delta").load(self.log.root)

    def write(self, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        if self.format == "delta":
            return self._delta_write(df, partition_by)
        path = self.log.new_data_path()
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.log.append(path, "snapshot")
        # With the schema, since a partitioned table without rows has no file to tell it.
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def latest_path(self) -> str | None:
        entries = self.log.entries()
        return entries[-1].path if entries else None

    def read(self) -> DataFrame:
        if self.format == "delta":
            return self.spark.read.format("delta").load(self.log.root)
        path = self.latest_path()
        if path is None:
            raise FileNotFoundError(f"no committed version under {self.log.root}")
        return self.spark.read.parquet(path)

    def publish(self, name: str) -> None:
        """Let the catalog view ``name`` show the latest committed version.

        The view is replaced as a whole, so its readers see one version or the next. An
        existing table of that name is left alone and raises an error.
        """
        source = self.log.root if self.format == "delta" else self.latest_path()
        if source is None:
            raise FileNotFoundError(f"no committed version under {self.log.root}")
        quoted = source.replace("`", "``")
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {self.format}.`{quoted}`")

    def exists(self) -> bool:
        if self.format == "delta":
            try:
                self.read().schema
                return True
            except AnalysisException:
                return False
        return self.latest_path() is not None


class RunHistory:
    """A results history where runs are added or replaced whole.

    Each commit is a segment that covers a set of run stamps. Reading takes,
    for every run stamp, the rows of the newest segment that covers it.
    """

    def __init__(self, spark: SparkSession, root: str, run_column: str = "run_date"):
        self.spark = spark
        self.log = CommitLog(spark, root)
        self.run_column = run_column

    def exists(self) -> bool:
        return bool(self.log.entries())

    def add_runs(self, df: DataFrame, runs: list[str]) -> None:
        """Commit ``df`` as the whole content of the runs ``runs``."""
        path = self.log.new_data_path()
        df.write.mode("errorifexists").parquet(path)
        self.log.append(path, "runs", json.dumps(sorted(runs)))

    def read(self) -> DataFrame:
        entries = self.log.entries()
        if not entries:
            raise FileNotFoundError(f"no committed runs under {self.log.root}")
        parts = []
        covered_later: set[str] = set()
        for entry in reversed(entries):
            runs = set(json.loads(entry.tag))
            part = self.spark.read.parquet(entry.path)
            if covered_later:
                part = part.where(~F.col(self.run_column).isin(*sorted(covered_later)))
            parts.append(part)
            covered_later |= runs
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


class BatchLog:
    """An append-only table where each micro-batch commits at most once.

    A batch that is run again after a failure finds its commit and writes
    nothing, so its rows are never doubled. With ``partition``, a column, rows are stored
    in folders by its values, and a reader that filters on it opens only those.
    """

    def __init__(self, spark: SparkSession, root: str, partition: str | None = None):
        self.spark = spark
        self.log = CommitLog(spark, root)
        self.partition = partition

    def committed(self) -> list:
        return [e for e in self.log.entries() if e.kind == "batch"]

    def append(self, df: DataFrame, batch_id: int, checkpoint: str, dealt: bool = False) -> None:
        """Commit a batch once; its id counts within the stream that keeps ``checkpoint``.

        ``dealt`` says that the rows are already dealt by ranges of the partition column.
        """
        tag = f"{checkpoint}#{batch_id}"
        if any(e.tag == tag for e in self.committed()):
            return
        # A partitioned table's batches are partitions themselves, so that Spark reads several as one table.
        path = f"{self.log.root}/batch=b{uuid.uuid4().hex}" if self.partition else self.log.new_data_path()
        writer = df.write.mode("errorifexists")
        if self.partition:
            # Ranges keep the files few and still deal a busy value over several tasks.
            spread = df if dealt else df.repartitionByRange(self.partition, F.xxhash64(*df.columns))
            writer = spread.write.mode("errorifexists").partitionBy(self.partition)
        writer.parquet(path)
        self.log.append(path, "batch", tag)

    def read(self, schema, last: int | None = None) -> DataFrame:
        """The rows of all batches, or of the ``last`` ones."""
        paths = [e.path for e in self.committed()][-last if last else None :]
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema)
        if self.partition:
            return reader.option("basePath", self.log.root).parquet(*paths).drop("batch")
        return reader.parquet(*paths)


class KeyedLog:
    """A table with one row per key that is added to, never rewritten for a few new rows.

    A merge appends the incoming rows as a segment. Reading puts the segments together and keeps the ``newest``
    row of each key. When ``fan_in`` segments of a level are there, they are merged into one of the next level, so that a
    row is rewritten once for each level and reading opens few segments. The entry of a merged segment names
    those that it stands for; they leave the table when it is committed.
    """

    def __init__(self, spark: SparkSession, root: str, newest: Callable[[DataFrame], DataFrame], fan_in: int = 8):
        self.spark = spark
        self.log = CommitLog(spark, root)
        self.newest = newest
        self.fan_in = fan_in

    def _segments(self) -> tuple[dict[str, int], set[str]]:
        """Level of each segment that counts, by path, and the names of all batches merged so far."""
        entries = [(e.path, json.loads(e.tag)) for e in self.log.entries() if e.kind == "segment"]
        merged = {path for _, tag in entries for path in tag["merged"]}
        return {path: tag["level"] for path, tag in entries if path not in merged}, {tag["batch"] for _, tag in entries}

    def _append(self, rows: DataFrame, level: int, merged: list[str], batch: str | None = None) -> None:
        path = self.log.new_data_path()
        rows.write.mode("errorifexists").parquet(path)
        self.log.append(path, "segment", json.dumps({"level": level, "merged": merged, "batch": batch}))

    def exists(self) -> bool:
        return bool(self._segments()[0])

    def merge(self, rows: DataFrame, batch: str | None = None) -> None:
        """Add the newest rows of ``rows``. A named batch that was merged before writes nothing."""
        segments, batches = self._segments()
        if batch is None or batch not in batches:
            self._append(self.newest(rows), 0, [], batch)
            segments, _ = self._segments()
        level = 0
        while len(full := [path for path, at in segments.items() if at == level]) >= self.fan_in:
            self._append(self.newest(self.spark.read.parquet(*full)), level + 1, full)
            segments, _ = self._segments()
            level += 1

    def read(self) -> DataFrame:
        segments, _ = self._segments()
        if not segments:
            raise FileNotFoundError(f"nothing merged under {self.log.root}")
        return self.newest(self.spark.read.parquet(*segments))
