"""Report results on the small made-up clinic, worked out by hand from its rules."""

from decimal import Decimal

import pytest

from pulsebook.plans import analytics, reports
from pulsebook.schema import spec
from tests.seed import AGES, VISITS, bill_of, procedures_of, seed_db

IMAGING, WARD = "Heart Imaging", "Follow-up Ward"


@pytest.fixture(scope="module")
def db(spark):
    return seed_db(spark)


def test_monthly_billing(db):
    rows = [tuple(r) for r in reports.department_monthly_billing(db).collect()]
    assert rows == [
        (IMAGING, "2025-01", 1, 60, 60), (WARD, "2025-02", 1, 120, 0), (IMAGING, "2025-04", 1, 240, 0),
        (WARD, "2025-05", 1, 300, 300), (IMAGING, "2025-07", 1, 420, 420), (WARD, "2025-08", 1, 480, 0),
        (IMAGING, "2025-10", 1, 600, 0), (WARD, "2025-11", 1, 660, 660)]


def test_revenue_between_dates_includes_both_days(db):
    rows = reports.monthly_department_revenue(db, "2025-02-10", "2025-04-10").collect()
    assert [r.billing_month for r in rows] == ["2025-02", "2025-04"]


def test_bp_trend(db):
    rows = reports.patient_bp_trend(db).collect()
    assert [(r.visit_id, r.systolic_bp) for r in rows] == [(v, 110 + 5 * v) for v in (1, 7, 2, 8, 3, 9, 4, 10, 5, 6)]


def test_revenue_risk(db):
    rows = {r[0]: tuple(r)[1:6] for r in reports.department_revenue_risk(db).collect()}
    assert rows.pop("Rhythm Clinic") == (4, 0, None, None, None)
    assert rows == {IMAGING: (4, 4, 1320, 480, 840), WARD: (4, 4, 1560, 960, 600)}


def test_utilization(db):
    rows = {r.patient_id: (r.visit_count, r.procedure_events, r.avg_sys_bp)
            for r in reports.patient_utilization(db).collect()}
    # A reading counts once for each procedure of its visit, and once if there is none.
    assert rows == {1: (2, 4, "138"), 2: (2, 2, "130"), 3: (2, 4, "133"), 4: (2, 2, "150"), 5: (2, 4, "135"),
                    6: (2, 2, "140")}


def test_above_average_procedures(db):
    # 9, 6 and 3 charges of 40, 80 and 120: 66.67 on average.
    assert [r[0] for r in reports.above_average_procedures(db).collect()] == ["P3", "P2"]


def test_latest_diagnosis(db):
    rows = reports.latest_diagnosis(db).collect()
    assert [r.patient_id for r in rows] == [1, 2, 3, 4, 5, 6]


def test_top_billed(db):
    rows = [(r.visit_month, r.visit_id, r.bill_rank_in_month) for r in reports.top_billed_visits(db).collect()]
    assert rows == [(f"2025-{v:02d}", v, 1) for v in (1, 2, 4, 5, 7, 8, 10, 11)]


@pytest.mark.parametrize("report", [reports.patient_outstanding, reports.patient_outstanding_correlated])
def test_outstanding(db, report):
    rows = [(r.patient_id, r.total_outstanding, r.visit_count) for r in report(db).collect()]
    assert rows == [(4, Decimal(840), 2), (2, Decimal(600), 2)]


def test_ages(db):
    rows = {r.mrn: r.age_years for r in reports.patient_ages(db, as_of="2026-03-01").collect()}
    assert rows == {f"M{i}": age for i, age in enumerate(AGES, 1)}
    assert [tuple(r) for r in reports.patient_age_lookup(db, 1, as_of="2026-01-31").collect()] == [(30,)]
    assert [tuple(r) for r in reports.patient_age_lookup(db, 999, as_of="2026-03-01").collect()] == [(None,)]


def test_line_level_billing_audits(spark, db):
    # Invoice 1 bills visit 1, where only procedure 1 was performed.
    lines = spark.createDataFrame([(1, 1, "PROCEDURE", "extra", 1, Decimal("25.00"), 4),
                                   (2, 1, "PROCEDURE", "consult", 1, Decimal("40.00"), 1)], spec("invoice_line").schema)
    audited = db.with_table("invoice_line", lines)
    wrong = analytics.billed_unperformed_procedures(audited).collect()
    assert [(r.invoice_line_id, r.visit_id, r.procedure_id) for r in wrong] == [(1, 1, 4)]
    leaked = {(r.visit_id, r.procedure_id) for r in analytics.unbilled_procedures(audited).collect()}
    assert leaked == {(v, p) for v in VISITS if bill_of(v) for p in procedures_of(v)} - {(1, 1)}
