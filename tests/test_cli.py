"""The command line prints the summary and the sections."""

import contextlib
import io

from certwatch.__main__ import main
from certwatch.operators.tls import LiveTls


def test_report_command_prints_counts(spark, sf0001):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        main(["report", sf0001])
    text = out.getvalue()
    assert "expiring_soon" in text and "Invalid Certificates" in text


def test_audit_command_stores_and_prints(spark, sf0001):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        main(["audit", sf0001, "--threshold-days", "30"])
    text = out.getvalue()
    assert "results stored under" in text and "Expired Certificates" in text


def test_live_audit_of_a_catalog_table_publishes_its_results(spark, scratch_dir):
    # Made-up endpoints; no connection is opened.
    def connect(hostname, port, timeout):
        if hostname == "down.example":
            raise ConnectionRefusedError("connection refused")
        return {"notBefore": "Jan  1 00:00:00 2020 GMT", "notAfter": "Jan  1 00:00:00 2021 GMT"}, "192.0.2.1"

    hosts = spark.createDataFrame([("up.example", 443), ("down.example", 443)], "hostname string, port int")
    hosts.createOrReplaceTempView("live_inventory")
    command = ["audit", scratch_dir, "--live", "--inventory", "live_inventory", "--publish", "live_results"]
    for _ in range(2):
        with contextlib.redirect_stdout(io.StringIO()):
            main(command, connect=connect)
        assert {(r.hostname, r.cert_status) for r in spark.table("live_results").collect()} == {("up.example", "expired"), ("down.example", "invalid")}


def test_live_probes_are_spread_over_the_cluster(spark):
    probed = LiveTls(connect=None).probe(spark.range(1).selectExpr("'a.example' hostname", "443 port"))
    assert f"RoundRobinPartitioning({spark.sparkContext.defaultParallelism})" in probed._jdf.queryExecution().executedPlan().toString()
