"""Plan-shape checks: the properties that keep the jobs cheap at scale."""

import contextlib
import io
import re

from blotter.jobs import force, shootings, stops


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_sentiment_runs_without_python(spark, sf001):
    plan = _plan(stops.demeanor_sentiment(spark, sf001))
    assert "EvalPython" not in plan and "MapInPandas" not in plan
    # Only the columns the score needs are read.
    schemas = _read_schemas(plan)
    assert schemas and all(len(s.split(",")) <= 2 for s in schemas)


def test_report_reads_only_its_columns_and_limits_versions_before_shuffle(spark, sf001):
    plan = _plan(stops.stops_by_precinct(spark, sf001))
    assert [len(s.split(",")) for s in _read_schemas(plan)] == [4]
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_join_filters_null_keys_at_the_scan(spark, sf001):
    plan = _plan(force.merged_pairs(spark, sf001))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert len(pushed) == 2 and all("IsNotNull(TRI_Incident_Number)" in p for p in pushed)


def test_cleaning_adds_constant_plan_depth(spark, sf001):
    # One projection per rule set, however many columns a rule touches.
    raw = shootings._raw(spark, sf001)
    depth_raw = raw._jdf.queryExecution().analyzed().treeString().count("Project")
    depth_clean = shootings.clean(spark, sf001)._jdf.queryExecution().analyzed().treeString().count("Project")
    assert depth_clean - depth_raw <= 5
