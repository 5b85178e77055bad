"""Plan shape: native expressions after the scan, pushed filters, pruned columns."""

import contextlib
import io

from certwatch.plans import audit, probe_log, rules


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_assessment_runs_no_python(spark, sf001):
    plan = _plan(audit.assess_probe_log(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(rules.extract_issuer(spark, sf001))
    assert "PushedFilters: [IsNull(error)]" in plan
    assert "ReadSchema: struct<hostname:string,port:int,observed_at:timestamp,issuer:" in plan
    assert "subject" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_latest_per_endpoint_is_one_aggregate_with_partial_combining(spark, sf001):
    plan = _plan(probe_log.latest_observation_per_endpoint(spark, sf001))
    assert plan.count("Exchange") == 1
    assert "partial_max_by" in plan or "partial_" in plan
