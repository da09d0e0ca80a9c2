"""Boundary cases of the reports and rules, each on a few rows built for the case."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pulsebook.operators import validate
from pulsebook.plans import reports
from tests.seed import frames

T0 = dt.datetime(2025, 6, 1, 9, 0)


def _visit(vid, pid=1, dept=1, start=T0, **kw):
    row = {"visit_id": vid, "patient_id": pid, "provider_id": 1, "department_id": dept, "visit_start": start,
           "visit_type": "OUTPATIENT", "visit_status": "COMPLETED"}
    row.update(kw)
    return row


def _invoice(iid, vid, total, paid=0, **kw):
    row = {"invoice_id": iid, "visit_id": vid, "issued_at": T0, "invoice_status": "OPEN",
           "total_amount": Decimal(str(total)), "paid_amount": Decimal(str(paid))}
    row.update(kw)
    return row


def _patient(pid, **kw):
    row = {"patient_id": pid, "mrn": f"M{pid}", "first_name": "Ann", "last_name": f"Test{pid}",
           "date_of_birth": "1980-01-01", "sex": "F", "created_at": T0}
    row.update(kw)
    return row


def test_risk_bands_and_null_sums(spark):
    owed = ["0", "0.99", "1", "200", "200.01"]
    depts = [{"department_id": i, "dept_code": f"BHC-{i}", "name": f"D{i}"} for i in range(1, 8)]
    visits, invoices = [], []
    for i, amount in enumerate(owed, start=1):
        visits += [_visit(10 * i, dept=i), _visit(10 * i + 1, dept=i)]
        invoices.append(_invoice(i, 10 * i, Decimal(amount) + 5, 5))
    visits += [_visit(60, dept=6), _visit(61, dept=6), _visit(70, dept=7)]  # no invoices; one visit only
    db = frames(spark, {"department": depts, "clinical_visit": visits, "invoice": invoices})
    rows = {r.department_name: r for r in reports.department_revenue_risk(db).collect()}
    assert {k: v.outstanding_risk for k, v in rows.items()} == {
        "D1": "LOW_OR_NONE", "D2": "LOW_OR_NONE", "D3": "MEDIUM_OUTSTANDING", "D4": "MEDIUM_OUTSTANDING",
        "D5": "HIGH_OUTSTANDING", "D6": "LOW_OR_NONE"}
    assert rows["D6"].total_billed is None and rows["D6"].total_invoices == 0
    order = [r.department_name for r in reports.department_revenue_risk(db).collect()]
    assert order[-1] == "D6" and order[0] == "D5"


def test_utilization_zero_visits_and_half_up_mean(spark):
    patients = [_patient(1), _patient(2)]
    visits = [_visit(1, pid=2), _visit(2, pid=2, start=T0 + dt.timedelta(days=1))]
    vitals = [{"visit_id": 1, "systolic_bp": 126, "recorded_at": T0},
              {"visit_id": 2, "systolic_bp": 127, "recorded_at": T0}]
    procs = [{"visit_id": v, "procedure_id": 1, "performed_at": T0, "quantity": 1, "unit_price": Decimal(1)}
             for v in (1, 2)]
    db = frames(spark, {"patient": patients, "clinical_visit": visits, "visit_vitals": vitals,
                        "visit_procedure": procs})
    rows = {r.patient_id: r for r in reports.patient_utilization(db).collect()}
    assert (rows[1].visit_count, rows[1].procedure_events, rows[1].avg_sys_bp, rows[1].utilization_segment) == (
        0, 0, "Not recorded", "LOW_UTILIZATION")
    assert rows[2].avg_sys_bp == "127" and rows[2].utilization_segment == "MEDIUM_UTILIZATION"


def _procedure(pid, price):
    return {"procedure_id": pid, "proc_code": f"P{pid}", "name": f"Proc {pid}", "category": "ECG",
            "base_price": Decimal(price)}


def _charge(vid, pid, price, minute=0):
    return {"visit_id": vid, "procedure_id": pid, "performed_at": T0 + dt.timedelta(minutes=minute),
            "quantity": 1, "unit_price": Decimal(price)}


def test_above_average_edges(spark):
    # Procedure 1: 200.00, 200.00, 200.01 over a base of 200.00; procedure 2 is cheap.
    charges = [_charge(1, 1, "200.00", 0), _charge(1, 1, "200.00", 1), _charge(1, 1, "200.01", 2),
               _charge(2, 2, "10.00")]
    db = frames(spark, {"procedure_master": [_procedure(1, "200.00"), _procedure(2, "10.00")],
                        "visit_procedure": charges})
    rows = [tuple(r) for r in reports.above_average_procedures(db).collect()]
    assert rows == [("P1", "Proc 1", Decimal("200.00"), Decimal("200.00"), "ABOVE_BASE")]
    # A mean equal to the cut-off is out: one procedure only, so its mean is the cut-off.
    db = frames(spark, {"procedure_master": [_procedure(1, "5.00")], "visit_procedure": [_charge(1, 1, "5.00")]})
    assert reports.above_average_procedures(db).count() == 0


def test_latest_diagnosis_ties_and_undiagnosed_latest(spark):
    patients = [_patient(1), _patient(2)]
    visits = [_visit(1, pid=1), _visit(2, pid=1), _visit(3, pid=2),
              _visit(4, pid=2, start=T0 + dt.timedelta(days=5))]
    vdx = [{"visit_id": v, "diagnosis_id": d, "diagnosis_role": "PRIMARY", "recorded_at": T0}
           for v, d in [(1, 1), (2, 2), (3, 1)]]
    dx = [{"diagnosis_id": i, "icd10_code": f"C{i}", "name": f"N{i}"} for i in (1, 2)]
    db = frames(spark, {"patient": patients, "clinical_visit": visits, "visit_diagnosis": vdx, "diagnosis": dx})
    rows = reports.latest_diagnosis(db).collect()
    assert sorted((r.patient_id, r.icd10_code) for r in rows) == [(1, "C1"), (1, "C2")]


def test_rank_ties_leave_gaps(spark):
    visits = [_visit(i, start=T0 + dt.timedelta(hours=i)) for i in range(1, 6)]
    invoices = [_invoice(i, i, amt) for i, amt in zip(range(1, 6), [9, 8, 7, 7, 6])]
    db = frames(spark, {"patient": [_patient(1)], "department": [{"department_id": 1, "dept_code": "BHC-1",
                                                                   "name": "D"}],
                        "clinical_visit": visits, "invoice": invoices})
    ranks = [r.bill_rank_in_month for r in reports.top_billed_visits(db).collect()]
    assert ranks == [1, 2, 3, 3]


@pytest.mark.parametrize("report", [reports.patient_outstanding, reports.patient_outstanding_correlated])
def test_outstanding_threshold_is_strict(spark, report):
    db = frames(spark, {"patient": [_patient(1), _patient(2), _patient(3)],
                        "clinical_visit": [_visit(1, pid=1), _visit(2, pid=2), _visit(3, pid=3)],
                        "invoice": [_invoice(1, 1, "100.00"), _invoice(2, 2, "100.01")]})
    assert [r.patient_id for r in report(db).collect()] == [2]


def test_leap_day_birthday(spark):
    db = frames(spark, {"patient": [_patient(1, date_of_birth="2000-02-29"), _patient(2, date_of_birth="2001-02-30"),
                                    _patient(3, date_of_birth="2000-2-29")]})
    ages = {d: {r.patient_id: r.age_years for r in reports.patient_ages(db, as_of=d).collect()}
            for d in ("2001-02-28", "2001-03-01")}
    assert ages["2001-02-28"] == {1: 0, 2: None, 3: None}
    assert ages["2001-03-01"][1] == 1


def test_end_date_counts_whole_day(spark):
    db = frames(spark, {"department": [{"department_id": 1, "dept_code": "BHC-1", "name": "D"}],
                        "clinical_visit": [_visit(1, start=dt.datetime(2026, 2, 28, 9, 0)),
                                           _visit(2, start=dt.datetime(2026, 3, 1, 0, 0))],
                        "invoice": [_invoice(1, 1, 10), _invoice(2, 2, 20)]})
    rows = reports.monthly_department_revenue(db, "2025-06-01", "2026-02-28").collect()
    assert [(r.billing_month, r.total_invoices) for r in rows] == [("2026-02", 1)]


# ---------------------------------------------------------------------- rules


def _rules(db, families, table):
    return {(r.rule, r.row_key) for r in validate.check(db, families, [table]).collect()}


def test_unique_ignores_case_but_not_spaces(spark):
    db = frames(spark, {"patient": [_patient(1, mrn="MRN-1"), _patient(2, mrn="mrn-1"), _patient(3, mrn=" X"),
                                    _patient(4, mrn="X")]})
    assert _rules(db, {"unique"}, "patient") == {("unique:mrn", "1"), ("unique:mrn", "2")}


def test_null_reference_passes_and_orphans_fail(spark):
    lines = [{"invoice_line_id": 1, "invoice_id": 1, "line_type": "OTHER", "description": "x", "quantity": 1,
              "unit_price": Decimal(1), "procedure_id": None},
             {"invoice_line_id": 2, "invoice_id": 9, "line_type": "OTHER", "description": "x", "quantity": 1,
              "unit_price": Decimal(1), "procedure_id": 7}]
    db = frames(spark, {"invoice_line": lines, "invoice": [_invoice(1, 1, 1)], "procedure_master": []})
    assert _rules(db, {"foreign_key"}, "invoice_line") == {
        ("foreign_key:invoice_id", "2"), ("foreign_key:procedure_id", "2")}


def test_equal_ends_and_paired_columns(spark):
    visits = [_visit(1, visit_end=T0), _visit(2, scheduled_start=T0, scheduled_end=T0),
              _visit(3, scheduled_start=T0), _visit(4, scheduled_start=T0, scheduled_end=T0 + dt.timedelta(hours=1))]
    vitals = [{"visit_id": i, "systolic_bp": s, "diastolic_bp": d, "recorded_at": T0}
              for i, (s, d) in enumerate([(120, None), (300, None), (90, 90), (None, None)], start=1)]
    db = frames(spark, {"clinical_visit": visits, "visit_vitals": vitals})
    assert _rules(db, {"interval", "paired"}, "clinical_visit") == {
        ("ck_scheduled_time", "2"), ("ck_scheduled_time", "3")}
    assert _rules(db, {"paired"}, "visit_vitals") == {("ck_bp", "2"), ("ck_bp", "3")}


def test_enumerations_ignore_case_not_spaces_and_prefix_check(spark):
    db = frames(spark, {"invoice": [_invoice(1, 1, 1, invoice_status="paid"), _invoice(2, 1, 1, invoice_status=" PAID"),
                                    _invoice(3, 1, 5, 6)],
                        "department": [{"department_id": 1, "dept_code": "bhc-abc", "name": "a"},
                                       {"department_id": 2, "dept_code": " BHC-ABC", "name": "b"}]})
    assert _rules(db, {"domain", "paid"}, "invoice") == {("ck_invoice_status", "2"), ("ck_invoice_paid", "3")}
    assert _rules(db, {"pattern"}, "department") == {("ck_dept_code", "2")}


def test_primary_key_repeats_and_composite_text_case(spark):
    cov = [{"patient_id": 1, "plan_id": 1, "member_id": "AB", "start_date": dt.date(2024, 1, 1), "is_primary": True},
           {"patient_id": 1, "plan_id": 1, "member_id": "ab", "start_date": dt.date(2024, 1, 1), "is_primary": True},
           {"patient_id": 1, "plan_id": 2, "member_id": None, "start_date": dt.date(2024, 1, 1), "is_primary": True}]
    db = frames(spark, {"insurance_coverage": cov, "invoice": [_invoice(1, 1, 1), _invoice(1, 1, 1)]})
    assert _rules(db, {"primary_key"}, "insurance_coverage") == {
        ("primary_key", "1|1|AB|2024-01-01"), ("primary_key", "1|1|ab|2024-01-01")}
    assert _rules(db, {"primary_key"}, "invoice") == {("primary_key", "1")}
    assert ("not_null:member_id", "1|2||2024-01-01") in _rules(db, {"not_null"}, "insurance_coverage")


def test_results_do_not_depend_on_session_time_zone(spark):
    from tests.seed import seed_db

    db = seed_db(spark)
    runs = []
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            runs.append((sorted(reports.department_monthly_billing(db).collect()),
                         sorted(reports.monthly_department_revenue(db, "2025-06-05", "2025-11-20").collect()),
                         sorted(map(tuple, reports.top_billed_visits(db).collect()))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert runs[0] == runs[1] == runs[2]
