"""Postings and plans, merged patients, text imports and the billing stream, on small hand-worked tables."""

import datetime as dt
from decimal import Decimal

from pulsebook.operators.identity import merge_duplicates
from pulsebook.plans.payers_and_staff import posting_plan_audit
from pulsebook.schema import spec
from pulsebook.streaming import streams
from tests.seed import seed_db

DAY = dt.date(2025, 1, 1)


def table(spark, name, rows):
    return spark.createDataFrame([{c: r.get(c) for c in spec(name).column_names} for r in rows], spec(name).schema)


def test_posting_and_plan_rules(spark):
    db = seed_db(spark)
    postings = [(1, 1, DAY, None), (1, 1, DAY, DAY), (1, 2, DAY, dt.date(2024, 1, 1)), (99, 1, DAY, None)]
    plans = [(1, "Oak", "Basic", "public"), (2, "OAK", "basic", "PRIVATE"), (3, "Oak", "Plus", "OTHER"), (4, "Elm", "Plus", None)]
    db = (db.with_table("staff_assignment", spark.createDataFrame(postings, spec("staff_assignment").schema))
          .with_table("insurance_plan", spark.createDataFrame(plans, spec("insurance_plan").schema))
          .with_table("insurance_coverage", table(spark, "insurance_coverage", [
              {"patient_id": 1, "plan_id": p, "member_id": "m", "start_date": DAY, "is_primary": True} for p in (1, 7, 7)])))
    assert sorted(map(tuple, posting_plan_audit(db).collect())) == [
        ("insurance_coverage", "foreign_key:plan_id", "1|7|m|2025-01-01"),
        ("insurance_plan", "ck_plan_type", "3"),
        ("insurance_plan", "not_null:plan_type", "4"),
        ("insurance_plan", "unique:payer_name,plan_name", "1"),
        ("insurance_plan", "unique:payer_name,plan_name", "2"),
        ("staff_assignment", "ck_staff_assignment_dates", "1|2|2025-01-01"),
        ("staff_assignment", "foreign_key:provider_id", "99|1|2025-01-01"),
        ("staff_assignment", "primary_key", "1|1|2025-01-01")]


def test_merging_moves_visits_and_ends(spark, tmp_path):
    people = [(1, "Ana", "Lim", "1990-01-02"), (2, " ana ", "LIM", "1990-01-02"), (2, "Bo", "Ek", "1980-05-05"),
              (3, "bo", "ek", "1980-05-05"), (4, "Ana", "Lim", "1990-13-02"), (5, " ", "Lim", "1990-01-02"), (6, " ", "Lim", "1990-01-02")]
    names = ("patient_id", "first_name", "last_name", "date_of_birth")
    patient = table(spark, "patient", [dict(zip(names, p)) for p in people])
    visits = table(spark, "clinical_visit", [{"visit_id": v, "patient_id": p} for v, p in ((1, 1), (2, 2), (2, 2), (3, 3), (4, None), (5, 9))])
    coverage = table(spark, "insurance_coverage", [{"patient_id": 3, "plan_id": 1}])
    moved = merge_duplicates(patient, visits, coverage, f"{tmp_path}/one")
    assert sorted(map(tuple, moved.collect())) == [(2, 1, 2, 0), (3, 1, 1, 1)]

    def stored(name):
        return spark.read.schema(spec(name).schema).parquet(f"{tmp_path}/one/{name}")

    assert sorted(r.patient_id for r in stored("patient").collect()) == [1, 4, 5, 6]
    assert sorted((r.visit_id, r.patient_id or 0) for r in stored("clinical_visit").collect()) == [
        (1, 1), (2, 1), (2, 1), (3, 1), (4, 0), (5, 9)]
    again = merge_duplicates(stored("patient"), stored("clinical_visit"), stored("insurance_coverage"), f"{tmp_path}/two")
    assert again.isEmpty()


def test_billing_stream_writes_only_changed_months(spark, tmp_path):
    db = seed_db(spark)
    visits = table(spark, "clinical_visit", [
        {"visit_id": v, "department_id": 1, "visit_start": dt.datetime(2025, v, 1)} for v in (1, 2)])
    db, landing, sink = db.with_table("clinical_visit", visits), f"{tmp_path}/landing", f"{tmp_path}/out"

    def deliver(*rows):
        table(spark, "invoice", [{"invoice_id": i, "visit_id": v, "total_amount": Decimal(t), "paid_amount": Decimal(0)}
                                 for i, v, t in rows]).write.mode("append").parquet(landing)
        source = streams.table_stream(spark, landing, "invoice")
        out = streams.department_billing_stream(spark, source, db, sink, f"{tmp_path}/checkpoint")
        return {r.billing_month: (r.total_invoices, int(r.total_billed_amount)) for r in out.collect()}

    assert deliver((1, 1, 10), (2, 2, 20)) == {"2025-01": (1, 10), "2025-02": (1, 20)}
    assert deliver((1, 1, 10), (3, 1, 5)) == {"2025-01": (2, 25), "2025-02": (1, 20)}  # after a restart
    months = spark.read.parquet(f"{sink}/months").where("batch_id = 1")
    assert [r.billing_month for r in months.collect()] == ["2025-01"]
