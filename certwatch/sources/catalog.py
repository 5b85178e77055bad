"""Named catalog tables that change as a whole.

A named table shows the Parquet files of one folder. New rows are first written to a folder of
their own; then the table is pointed at it in one change of the catalog, so a query sees the old rows or the new
ones. Queries planned earlier go on reading the old folder, which stays on disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _columns(schema: T.StructType) -> list[tuple[str, str]]:
    return [(field.name, field.dataType.simpleString()) for field in schema.fields]


def point_table(spark: SparkSession, name: str, path: str, schema: T.StructType) -> None:
    """Let the table ``name`` show the Parquet files at ``path``.

    A table with other columns or in another format can't be pointed elsewhere. It is renamed, with
    its rows, to ``<name>_before_<id>``, and a new one takes its place; for that moment the name is free. A view of the name is an error.
    """
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    if spark.catalog.tableExists(name):
        facts = {row.col_name: row.data_type for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        same = facts.get("Provider") == "parquet" and "# Partition Information" not in facts
        if same and _columns(spark.table(name).schema) == _columns(schema):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
            return
        *database, table = name.split(".")
        spark.sql(f"ALTER TABLE {name} RENAME TO {'.'.join([*database, f'{table}_before_{uuid.uuid4().hex[:12]}'])}")
    columns = ", ".join(f"`{column.replace('`', '``')}` {kind}" for column, kind in _columns(schema))
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{location}'")


def replace_table(name: str, rows: DataFrame, folder: str) -> DataFrame:
    """Put ``rows`` in place of all that the table ``name`` holds, stored in a new folder under ``folder``; returns the table."""
    spark = rows.sparkSession
    path = f"{folder.rstrip('/')}/data-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    point_table(spark, name, path, rows.schema)
    return spark.table(name)
