"""Tables as folders of part files, tables without rows, and names of any length."""

import pyarrow.parquet as pq
import pytest

from certwatch.functions.hostname import is_valid_hostname
from certwatch.plans import audit, inventory, streams
from certwatch.plans import sql as expected
from tests.compare import assert_same

TABLES = ["endpoints", "handshakes", "observations"]
STREAMED = [
    (streams.streaming_endpoint_status, "STREAMING_ENDPOINT_STATUS"),
    (streams.streaming_expiry_alerts, "STREAMING_EXPIRY_ALERTS"),
    (streams.streaming_hourly_failure_counts, "STREAMING_HOURLY_FAILURE_COUNTS"),
    (streams.streaming_dedupe_observations, "STREAMING_DEDUPE_OBSERVATIONS"),
    (audit.resume_probe_after_stop, "RESUME_PROBE_AFTER_STOP"),
]


@pytest.mark.parametrize("job, sql", STREAMED, ids=lambda x: getattr(x, "__name__", None))
def test_streams_read_a_folder_of_part_files(spark, sf0001, scratch_dir, job, sql):
    for name in TABLES:
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert_same(job(spark, scratch_dir), getattr(expected, sql), sf0001)


def test_empty_tables_give_empty_results(spark, sf0001, scratch_dir):
    for name in TABLES:
        pq.write_table(pq.read_table(f"{sf0001}/{name}.parquet").slice(0, 0), f"{scratch_dir}/{name}.parquet")
    jobs = [job for job, _ in STREAMED]
    for job in [*jobs, inventory.inventory_quarantine, streams.upsert_endpoint_state]:
        assert job(spark, scratch_dir).collect() == [], job.__name__


@pytest.mark.parametrize("labels", [2_000, 20_000])
def test_long_names_are_not_well_formed(spark, labels):
    names = spark.range(1).selectExpr(f"concat(repeat('a.', {labels}), 'a') AS hostname")
    assert names.select(is_valid_hostname("hostname")).first()[0] is False
