"""A small made-up clinic for tests: twelve visits, one a month, whose values follow from the visit's number.

Visit ``v`` takes place on the tenth of month ``v``. The patients come in turn, so each has two visits. What a visit holds
is simple enough to work out the reports by hand in ``test_seed_scenario.py``.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pulsebook.schema import TABLE_NAMES, spec
from pulsebook.sources.tables import ClinicTables

DEPARTMENTS = ["Rhythm Clinic", "Heart Imaging", "Follow-up Ward"]
AGES = [31, 42, 53, 64, 75, 86]  # of patients 1 to 6 on 2026-03-01
VISITS = range(1, 13)
READ_UP_TO = 10  # later visits have no readings


def patient_of(v: int) -> int:
    return (v - 1) % len(AGES) + 1


def procedures_of(v: int) -> list[int]:
    """None to three procedures; procedure p costs 40 p, and the fourth is never performed."""
    return list(range(1, 1 + v % 4))


def bill_of(v: int) -> tuple[int, int] | None:
    """Billed and paid money: every third visit has no invoice, and even visits are not paid."""
    return None if v % 3 == 0 else (60 * v, 60 * v * (v % 2))


def rows_for(table: str, rows: list[dict]) -> list[tuple]:
    cols = spec(table).column_names
    return [tuple(r.get(c) for c in cols) for r in rows]


def frames(spark, tables: dict[str, list[dict]]) -> ClinicTables:
    """A clinic made of the given rows; missing columns are NULL, missing tables empty."""
    out = {}
    for name in TABLE_NAMES:
        out[name] = spark.createDataFrame(rows_for(name, tables.get(name, [])), spec(name).schema)
    return ClinicTables(spark, None, out)


def seed_rows() -> dict[str, list[dict]]:
    made = dt.datetime(2026, 3, 1, 8, 0)
    start = {v: dt.datetime(2025, v, 10, 9, 0) for v in VISITS}
    billed = [v for v in VISITS if bill_of(v)]
    return {
        "department": [{"department_id": i, "dept_code": f"BHC-{i}", "name": n} for i, n in enumerate(DEPARTMENTS, 1)],
        "provider": [{"provider_id": 1, "npi": "N1", "first_name": "Test", "last_name": "Provider",
                      "role": "CARDIOLOGIST", "active": True}],
        "patient": [{"patient_id": i, "mrn": f"M{i}", "first_name": f"Pat{i}", "last_name": "Example", "sex": "F",
                     "date_of_birth": f"{2026 - age}-02-01", "created_at": made} for i, age in enumerate(AGES, 1)],
        "diagnosis": [{"diagnosis_id": i, "icd10_code": f"X{i}", "name": f"Condition {i}"} for i in (1, 2, 3)],
        "procedure_master": [{"procedure_id": p, "proc_code": f"P{p}", "name": f"Procedure {p}", "category": "OTHER",
                              "base_price": Decimal(40 * p)} for p in (1, 2, 3, 4)],
        "clinical_visit": [{"visit_id": v, "patient_id": patient_of(v), "provider_id": 1, "department_id": v % 3 + 1,
                            "visit_start": start[v], "visit_end": start[v] + dt.timedelta(minutes=30),
                            "visit_type": "OUTPATIENT", "visit_status": "COMPLETED"} for v in VISITS],
        "visit_vitals": [{"visit_id": v, "systolic_bp": 110 + 5 * v, "diastolic_bp": 80, "heart_rate_bpm": 70,
                          "recorded_at": start[v]} for v in VISITS if v <= READ_UP_TO],
        "visit_diagnosis": [{"visit_id": v, "diagnosis_id": 1 + v % 3, "diagnosis_role": "PRIMARY",
                             "recorded_at": start[v]} for v in VISITS],
        "visit_procedure": [{"visit_id": v, "procedure_id": p, "performed_at": start[v], "quantity": 1,
                             "unit_price": Decimal(40 * p)} for v in VISITS for p in procedures_of(v)],
        "invoice": [{"invoice_id": i, "visit_id": v, "issued_at": start[v], "total_amount": Decimal(bill_of(v)[0]),
                     "paid_amount": Decimal(bill_of(v)[1]), "invoice_status": "PAID" if bill_of(v)[1] else "OPEN"}
                    for i, v in enumerate(billed, 1)],
    }


def seed_db(spark) -> ClinicTables:
    return frames(spark, seed_rows())
