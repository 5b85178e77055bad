"""Stopping and restarting: the restartable probe and the streaming jobs."""

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq

from certwatch.operators.probe import RecordedResponses
from certwatch.plans import audit, streams
from certwatch.plans import sql as expected
from certwatch.sources.store import BatchLog
from certwatch.sources.tables import ENDPOINTS, HANDSHAKES, OBSERVATIONS, read_table, stream_path
from certwatch.streaming import jobs
from certwatch.streaming.resumable_probe import ResumableProbe
from certwatch.streaming.source import probe_log_stream
from tests.compare import assert_same


def test_probe_stops_and_resumes_without_loss_or_repeats(spark, sf001, scratch_dir):
    transport = RecordedResponses(read_table(spark, sf001, HANDSHAKES))
    run = ResumableProbe(spark, f"{scratch_dir}/probe", slices=6)
    assert run.run(stream_path(sf001, ENDPOINTS), transport, slice_budget=2) is None
    assert not run.is_complete()
    done = run.run(stream_path(sf001, ENDPOINTS), transport)
    assert run.is_complete()
    assert_same(done, expected.PROBE_ENDPOINTS, sf001)
    again = ResumableProbe(spark, f"{scratch_dir}/probe", slices=6).run(stream_path(sf001, ENDPOINTS), transport)
    assert_same(again, expected.PROBE_ENDPOINTS, sf001)


def test_finished_probe_is_reused_until_its_inputs_change(spark, sf0001, scratch_dir):
    for name in (ENDPOINTS, HANDSHAKES):
        shutil.copyfile(f"{sf0001}/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    inventory = pq.read_table(f"{sf0001}/endpoints.parquet")
    first = audit.resume_probe_after_stop(spark, scratch_dir)
    assert first.count() == inventory.num_rows
    assert audit.resume_probe_after_stop(spark, scratch_dir).inputFiles() == first.inputFiles()
    pq.write_table(inventory.slice(0, 5), f"{scratch_dir}/endpoints.parquet")
    assert audit.resume_probe_after_stop(spark, scratch_dir).count() == 5


def _feed(data_dir: str, folder: str, parts: int):
    """Write the probe log as ``parts`` files in received_at order, yielding after each."""
    table = pq.read_table(f"{data_dir}/observations.parquet")
    table = table.take(pc.sort_indices(table, sort_keys=[("received_at", "ascending")]))
    size = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), f"{folder}/part-{i:03d}.parquet")
        yield i


def _restart_each_file(spark, data_dir, scratch_dir, job):
    folder = f"{scratch_dir}/stream"
    target = jobs.StreamTarget(checkpoint=f"{scratch_dir}/ck", output=f"{scratch_dir}/out")
    result = None
    for _ in _feed(data_dir, folder, parts=3):
        result = job(spark, probe_log_stream(spark, folder), target)
    return result


def test_streaming_endpoint_status_across_restarts(spark, sf0001, scratch_dir):
    result = _restart_each_file(spark, sf0001, scratch_dir, jobs.endpoint_status)
    assert_same(result, expected.STREAMING_ENDPOINT_STATUS, sf0001)


def test_streaming_dedupe_across_restarts(spark, sf0001, scratch_dir):
    result = _restart_each_file(spark, sf0001, scratch_dir, jobs.dedupe)
    assert_same(result, expected.STREAMING_DEDUPE_OBSERVATIONS, sf0001)


def test_streaming_alerts_across_restarts(spark, sf0001, scratch_dir):
    result = _restart_each_file(spark, sf0001, scratch_dir, jobs.expiry_alerts)
    assert_same(result, expected.STREAMING_EXPIRY_ALERTS, sf0001)


def test_streaming_hourly_counts_across_restarts(spark, sf0001, scratch_dir):
    result = _restart_each_file(spark, sf0001, scratch_dir, jobs.hourly_failure_counts)
    assert_same(result, expected.STREAMING_HOURLY_FAILURE_COUNTS, sf0001)


def test_streaming_in_many_small_batches(spark, sf0001, scratch_dir):
    folder = f"{scratch_dir}/stream"
    for _ in _feed(sf0001, folder, parts=5):
        pass
    target = jobs.StreamTarget(checkpoint=f"{scratch_dir}/ck", output=f"{scratch_dir}/out")
    result = jobs.dedupe(spark, probe_log_stream(spark, folder, files_per_batch=1), target)
    assert_same(result, expected.STREAMING_DEDUPE_OBSERVATIONS, sf0001)


def test_appending_the_same_run_twice_keeps_one_copy(spark, sf0001):
    from certwatch.plans import audit

    first = audit.append_run_to_history(spark, sf0001)
    rows = sorted(map(repr, first.collect()))
    second = audit.append_run_to_history(spark, sf0001)
    assert sorted(map(repr, second.collect())) == rows
    assert_same(second, expected.APPEND_RUN_TO_HISTORY, sf0001)


def test_hourly_windows_are_written_once_when_final(spark, sf0001, scratch_dir):
    from pyspark.sql import functions as F

    result = _restart_each_file(spark, sf0001, scratch_dir, jobs.hourly_failure_counts)
    target = jobs.StreamTarget(checkpoint=f"{scratch_dir}/ck", output=f"{scratch_dir}/out")
    final = jobs.final_hourly_failure_counts(spark, target)
    keys = ["window_start", "issue_category"]
    assert final.groupBy(*keys).count().where(F.col("count") > 1).count() == 0
    assert final.join(result, [*keys, "failures"], "left_anti").count() == 0
    assert final.count() > 0


def test_a_row_stamped_far_ahead_does_not_hide_later_failures(spark, scratch_dir):
    """Made-up probes: the first is stamped three days ahead of its arrival."""
    rows = ["timestamp'2024-01-04 00:00:00Z'", "timestamp'2024-01-01 01:00:00Z'", "timestamp'2024-01-01 02:00:00Z'"]
    target = jobs.StreamTarget(checkpoint=f"{scratch_dir}/ck", output=f"{scratch_dir}/out")
    for k, observed in enumerate(rows):
        made = f"SELECT 'a.example' hostname, {observed} observed_at, timestamp'2024-01-01 0{k}:30:00Z' received_at, 'timed out' error"
        spark.sql(made).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/stream")
        result = jobs.hourly_failure_counts(spark, probe_log_stream(spark, f"{scratch_dir}/stream"), target)
    assert [row.failures for row in result.collect()] == [1, 1, 1]


def test_streams_go_on_with_added_files_and_start_anew_on_replaced_ones(spark, sf0001, scratch_dir):
    log = pq.read_table(f"{sf0001}/observations.parquet")
    folder = f"{scratch_dir}/observations.parquet"
    os.makedirs(folder)
    counted = {}
    for step, (file, rows) in {"first": ("a", log.slice(0, 50)), "added": ("b", log.slice(0, 80)), "replaced": ("a", log.slice(100, 7))}.items():
        pq.write_table(rows, f"{folder}/{file}.parquet")
        result = streams.streaming_dedupe_observations(spark, scratch_dir)
        counted[step] = {row.observed_at for row in result.collect()}, result.inputFiles()
    distinct = lambda *parts: {t for part in parts for t in spark.createDataFrame(part.select(["observed_at"]).to_pandas()).toPandas()["observed_at"]}
    assert len(counted["first"][0]) == len(distinct(log.slice(0, 50)))
    assert len(counted["added"][0]) == len(distinct(log.slice(0, 80)))
    assert set(counted["first"][1]) < set(counted["added"][1])
    assert len(counted["replaced"][0]) == len(distinct(log.slice(0, 80), log.slice(100, 7)))
    assert not set(counted["added"][1]) & set(counted["replaced"][1])


def test_a_batch_reads_only_the_days_it_holds(spark, scratch_dir):
    log = BatchLog(spark, f"{scratch_dir}/log", partition="day")
    for day in range(3):
        log.append(spark.range(10).selectExpr("id", f"{day} AS day"), day, "stream")
    log.append(spark.range(10).selectExpr("id", "2 AS day"), 2, "stream")
    rows = log.read("id long, day int")
    assert rows.count() == 30
    assert {row.day for row in log.read("id long, day int", last=1).collect()} == {2}
    plan = rows.where("day IN (1)")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan or "PartitionFilters: [(day" in plan


def test_the_deduplicated_stream_shuffles_its_probes_once(spark, sf0001, scratch_dir, monkeypatch):
    plans, append = [], BatchLog.append
    monkeypatch.setattr(BatchLog, "append", lambda log, rows, *more, **options: (plans.append(rows._jdf.queryExecution().executedPlan().toString()), append(log, rows, *more, **options)))
    monkeypatch.setattr(jobs, "PROBES_PER_TASK", 500)
    target = jobs.StreamTarget(checkpoint=f"{scratch_dir}/ck", output=f"{scratch_dir}/out")
    jobs.dedupe(spark, probe_log_stream(spark, stream_path(sf0001, OBSERVATIONS)), target)
    assert [plan.count("Exchange ") for plan in plans] == [1]
    # The same ranges serve to store the probes by day.
    assert "rangepartitioning(day" in plans[0]


def test_each_slice_holds_the_responses_of_its_own_endpoints(spark, sf0001, scratch_dir):
    transport = RecordedResponses(read_table(spark, sf0001, HANDSHAKES))
    run = ResumableProbe(spark, f"{scratch_dir}/probe", slices=3)
    done = run.run(stream_path(sf0001, ENDPOINTS), transport)
    staged = spark.read.parquet(run.staged)
    assert staged.columns == ["hostname", "port", "_a1", "_a2"]
    assert staged.count() == done.count()
    assert staged.where("_a1.error IS NULL AND _a1 IS NOT NULL").count() == done.where("attempts = 1").count() > 0
