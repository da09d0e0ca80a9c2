"""Physical plans: everything stays in the JVM, filters and projections reach the scans, and
the top-k rank limit runs before the shuffle."""

import contextlib
import io

import pytest

from pulsebook import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

REPORTS = ["department_monthly_billing", "patient_bp_trend", "department_revenue_risk", "patient_utilization",
           "above_average_procedures", "latest_diagnosis", "top_billed_visits", "patient_outstanding_correlated",
           "patient_outstanding", "monthly_department_revenue", "patient_ages", "integrity_audit",
           "billing_rollup", "receivables_aging", "coverage_at_visit", "care_episodes", "visit_length_percentiles",
           "overlapping_coverage", "diagnosis_pairs", "procedure_mix_by_department",
           "subquery_correlated_sum", "top_k_per_group", "join_left_chain", "window_rank"]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_in_plan(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_rank_limit_before_shuffle(spark, sf001):
    assert "WindowGroupLimit" in plan_text(jobs.top_billed_visits(spark, sf001))


def test_date_range_pushed_to_scan(spark, sf001):
    text = plan_text(jobs.monthly_department_revenue(spark, sf001))
    assert "PushedFilters: [IsNotNull(visit_start), GreaterThanOrEqual(visit_start" in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(jobs.patient_bp_trend(spark, sf001))
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert scans and not any("notes" in s or "chief_complaint" in s or "email" in s for s in scans)


def test_correlated_balance_is_decorrelated(spark, sf001):
    text = plan_text(jobs.patient_outstanding_correlated(spark, sf001))
    assert "Subquery" not in text.split("== Physical Plan ==")[-1].split("\n\n")[0]


def test_correlated_sum_block_is_a_join(spark, sf001):
    text = plan_text(jobs.subquery_correlated_sum(spark, sf001))
    assert "Join" in text
