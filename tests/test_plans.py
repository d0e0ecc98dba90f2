"""Physical plans: no nested-loop joins, one payload parse, no Python, pushed filters."""

import pytest

from obsflow.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("name", ["period_join", "period_join_left", "observing_report",
                                  "observing_report_session", "comment_context_asof"])
def test_no_nested_loop_join(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("name", ["telemetry_report", "project_fields", "observation_log"])
def test_payload_parsed_once_per_source(spark, folder, name):
    plan = getattr(jobs, name)(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    scans = plan.count("Relation [")
    assert plan.count("from_json(") <= scans


@pytest.mark.parametrize("name", ["telemetry_report", "observation_log", "preset_changes", "seeing_by_night"])
def test_no_python_in_plan(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_time_filter_reaches_scan(spark, folder):
    plan = _plan(jobs.filter_time_range(spark, folder))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts" in plan


def test_month_filter_reaches_scan(spark, folder):
    # The table's files lie in one folder, so its reader skips row groups; test_store covers folders for each month.
    plan = _plan(jobs.scan_month(spark, folder))
    assert "PushedFilters: [IsNotNull(month), EqualTo(month," in plan


@pytest.mark.parametrize("name", ["telemetry_report", "observing_report", "observing_report_session"])
def test_payloads_stay_out_of_the_rank_shuffle(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    text = plan.toString().split("== Initial Plan ==")[0]
    assert text.count("from_json(") == 1
    exchanges = [line for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert exchanges and not any("msg#" in line for line in exchanges)


def test_top_k_is_planned_as_one(spark, folder):
    plan = _plan(jobs.recent_user_logs(spark, folder))
    assert "TakeOrderedAndProject" in plan or "Limit" in plan


@pytest.mark.parametrize("name", ["next_timestamp", "observing_sessions", "observing_report_session",
                                  "sort_by_time", "preset_changes", "comment_context_asof"])
def test_window_frames_are_running(spark, folder, name):
    # Frames that run to UNBOUNDED FOLLOWING are recomputed per row, which is quadratic.
    plan = _plan(getattr(jobs, name)(spark, folder)).lower()
    assert "unboundedfollowing" not in plan
