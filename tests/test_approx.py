"""Approximate queries against exact counts and ranks computed here."""

import math
from collections import defaultdict

from certwatch.functions.names import issuer_organization
from certwatch.functions.validity import days_until, parse_cert_time
from certwatch.plans import probe_log
from certwatch.sources.tables import OBSERVATIONS, read_table
from pyspark.sql import functions as F


def test_distinct_endpoints_within_five_percent(spark, sf001):
    got = {r.cert_issuer: r.endpoints_estimate for r in probe_log.approx_distinct_endpoints_per_issuer(spark, sf001).collect()}
    ok = read_table(spark, sf001, OBSERVATIONS).where(F.col("error").isNull())
    exact = {
        r.cert_issuer: r.n
        for r in ok.select(issuer_organization("issuer").alias("cert_issuer"), "hostname", "port")
        .distinct()
        .groupBy("cert_issuer")
        .count()
        .withColumnRenamed("count", "n")
        .collect()
    }
    assert set(got) == set(exact)
    for issuer, n in exact.items():
        assert abs(got[issuer] - n) <= 0.05 * n, (issuer, got[issuer], n)


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    got = {r.cert_issuer: r for r in probe_log.approx_days_to_expiry_quantiles(spark, sf001).collect()}
    ok = read_table(spark, sf001, OBSERVATIONS).where(F.col("error").isNull())
    ok = ok.withColumn("_na", parse_cert_time("not_after")).where(F.col("_na").isNotNull())
    values = defaultdict(list)
    for r in ok.select(issuer_organization("issuer").alias("i"), days_until("_na", "observed_at").alias("d")).collect():
        values[r.i].append(r.d)
    assert set(got) == set(values)
    for issuer, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[issuer].rows == n
        for q, field in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            exact_rank = max(1, math.ceil(q * n))
            value = getattr(got[issuer], field)
            assert value in vs
            ranks = [i + 1 for i, v in enumerate(vs) if v == value]
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n), (issuer, q, value)
