"""Endpoint identity.

An endpoint is a (hostname, port) pair compared exactly, with NULL equal to NULL.
Packing the pair into one struct column gives a key that joins and groups with
those semantics and that Spark hashes the same way on both sides of a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENDPOINT = "_endpoint"


def endpoint_key() -> Column:
    return F.struct(F.col("hostname"), F.col("port"))


def with_endpoint(df: DataFrame) -> DataFrame:
    return df.withColumn(ENDPOINT, endpoint_key())
