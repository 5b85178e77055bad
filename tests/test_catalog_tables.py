"""Named tables replaced as a whole: rows and schema, again and again, also by nothing."""

import uuid

import pytest
from pyspark.sql import functions as F

from certwatch.config import RESULT_COLUMNS, RESULT_SCHEMA
from certwatch.plans import audit
from certwatch.sources.catalog import point_table, replace_table


@pytest.fixture()
def name():
    return f"results_{uuid.uuid4().hex[:8]}"


def test_rows_are_replaced_and_open_queries_keep_theirs(spark, scratch_dir, name):
    replace_table(name, spark.range(5), scratch_dir)
    held = spark.table(name)
    assert held.count() == 5
    replace_table(name, spark.range(7), scratch_dir)
    assert spark.sql(f"SELECT count(*) FROM {name}").first()[0] == 7
    assert held.count() == 5
    replace_table(name, spark.range(0), scratch_dir)
    assert spark.table(name).columns == ["id"] and spark.table(name).count() == 0


def test_other_columns_take_the_name_and_the_old_rows_stay(spark, scratch_dir, name):
    spark.range(3).write.saveAsTable(name)
    replace_table(name, spark.range(4).select(F.lit("x").alias("odd `name`"), "id"), scratch_dir)
    assert spark.table(name).columns == ["odd `name`", "id"] and spark.table(name).count() == 4
    old = [t.name for t in spark.catalog.listTables() if t.name.startswith(f"{name}_before_")]
    assert [spark.table(t).count() for t in old] == [3]


def test_audit_runs_do_not_add_up(spark, sf0001):
    first = audit.catalog_audit_run(spark, sf0001).count()
    audit.catalog_audit_run(spark, sf0001)
    stored = spark.sql(f"SELECT * FROM {audit.RESULTS_TABLE}")
    assert stored.columns == RESULT_COLUMNS
    assert stored.count() == first == spark.read.parquet(f"{sf0001}/endpoints.parquet").count()


def test_empty_inventory_leaves_an_empty_table(spark, sf0001, scratch_dir):
    for table in ("endpoints", "handshakes"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").limit(0).write.parquet(f"{scratch_dir}/{table}.parquet")
    audit.catalog_audit_run(spark, sf0001)
    audit.catalog_audit_run(spark, scratch_dir)
    stored = spark.table(audit.RESULTS_TABLE)
    assert stored.count() == 0
    assert [(f.name, f.dataType) for f in stored.schema] == [(f.name, f.dataType) for f in RESULT_SCHEMA]
    point_table(spark, audit.INVENTORY_TABLE, f"{sf0001}/endpoints.parquet", spark.read.parquet(f"{sf0001}/endpoints.parquet").schema)
    assert spark.table(audit.INVENTORY_TABLE).count() > 0
