"""Committed tables: overwrite, empty writes, invisible partial writes, whole-run replacement."""

from pyspark.sql import functions as F

from certwatch.sources.store import CommitLog, RunHistory, SnapshotTable


def test_snapshot_replaces_rows_and_schema(spark, scratch_dir):
    table = SnapshotTable(spark, f"{scratch_dir}/t")
    table.write(spark.createDataFrame([(1, "a"), (1, "a")], "x int, y string"))
    assert sorted(table.read().collect()) == [(1, "a"), (1, "a")]
    table.write(spark.createDataFrame([("z",)], "w string"))
    stored = table.read()
    assert stored.columns == ["w"] and stored.collect() == [("z",)]
    table.write(spark.createDataFrame([], "p int, q string"))
    empty = table.read()
    assert empty.columns == ["p", "q"] and empty.count() == 0


def test_uncommitted_data_is_invisible(spark, scratch_dir):
    table = SnapshotTable(spark, f"{scratch_dir}/t")
    table.write(spark.createDataFrame([(1,)], "x int"))
    # A write that stopped before its commit: the data folder exists, the log entry does not.
    spark.createDataFrame([(2,)], "x int").write.parquet(CommitLog(spark, f"{scratch_dir}/t").new_data_path())
    assert table.read().collect() == [(1,)]


def test_run_history_replaces_whole_runs(spark, scratch_dir):
    history = RunHistory(spark, f"{scratch_dir}/h")
    seed = spark.createDataFrame([("a", "r1"), ("a", "r1"), ("b", "r2")], "hostname string, run_date string")
    history.add_runs(seed, ["r1", "r2"])
    new_run = spark.createDataFrame([("c", "r3")], "hostname string, run_date string")
    history.add_runs(new_run, ["r3"])
    history.add_runs(new_run, ["r3"])
    rows = sorted(tuple(r) for r in history.read().collect())
    assert rows == [("a", "r1"), ("a", "r1"), ("b", "r2"), ("c", "r3")]
    redo = spark.createDataFrame([("d", "r2")], "hostname string, run_date string")
    history.add_runs(redo, ["r2"])
    rows = sorted(tuple(r) for r in history.read().orderBy(F.col("hostname")).collect())
    assert rows == [("a", "r1"), ("a", "r1"), ("c", "r3"), ("d", "r2")]


def test_a_stopped_history_append_leaves_no_partial_run(spark, scratch_dir):
    history = RunHistory(spark, f"{scratch_dir}/h")
    history.add_runs(spark.createDataFrame([("a", "r1")], "hostname string, run_date string"), ["r1"])
    # An append that stopped after writing its data but before its commit entry.
    partial = spark.createDataFrame([("b", "r2"), ("c", "r1")], "hostname string, run_date string")
    partial.write.parquet(CommitLog(spark, f"{scratch_dir}/h").new_data_path())
    assert [tuple(r) for r in history.read().collect()] == [("a", "r1")]
