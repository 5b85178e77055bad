"""The endpoint state log: small batches write few rows, repeated ones none, and levels are merged."""

import json
import random
from datetime import datetime, timedelta, timezone

from certwatch.operators.state import newest
from certwatch.sources.store import KeyedLog

START = datetime(2024, 1, 1, tzinfo=timezone.utc)
SCHEMA = "hostname string, port int, observed_at timestamp, received_at timestamp, cert_status string"


def rows_of(spark, numbers):
    """One made-up state row for each (endpoint, hour)."""
    rows = [(f"h{key}" if key else None, 443, START + timedelta(hours=hour), START + timedelta(hours=hour), f"{key}-{hour}") for key, hour in numbers]
    return spark.createDataFrame(rows, SCHEMA)


def segment_rows(spark, log):
    return [spark.read.parquet(e.path).count() for e in log.log.entries()]


def test_a_small_batch_writes_few_rows_and_a_repeated_one_none(spark, scratch_dir):
    log = KeyedLog(spark, f"{scratch_dir}/state", newest)
    log.merge(rows_of(spark, [(key, hour) for key in range(200) for hour in (1, 2)]), "first")
    log.merge(rows_of(spark, [(3, 5), (3, 4), (7, 0)]), "second")
    assert segment_rows(spark, log) == [200, 2]
    before = {tuple(r) for r in log.read().collect()}
    log.merge(rows_of(spark, [(3, 5), (3, 4), (7, 0)]), "second")
    assert segment_rows(spark, log) == [200, 2]
    log.merge(rows_of(spark, [(3, 5), (7, 0)]))
    assert {tuple(r) for r in log.read().collect()} == before
    assert {r.hostname: r.cert_status for r in log.read().collect()} == {f"h{k}" if k else None: "3-5" if k == 3 else f"{k}-2" for k in range(200)}


def test_levels_are_merged_and_the_state_stays(spark, scratch_dir):
    log, pick, expected = KeyedLog(spark, f"{scratch_dir}/state", newest, fan_in=3), random.Random(2), {}
    for batch in range(10):
        numbers = [(pick.randrange(6), pick.randrange(1000)) for _ in range(4)]
        for key, hour in numbers:
            expected[key] = max(hour, expected.get(key, -1))
        log.merge(rows_of(spark, numbers), str(batch))
        assert {r.hostname: r.cert_status for r in log.read().collect()} == {f"h{k}" if k else None: f"{k}-{hour}" for k, hour in expected.items()}
    levels = [json.loads(e.tag)["level"] for e in log.log.entries()]
    assert levels.count(1) == 3 and levels.count(2) == 1
    assert sorted(log._segments()[0].values()) == [0, 2]
