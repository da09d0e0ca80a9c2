"""Double bookings, the research extract and shared views, on small made-up tables and against brute force."""

import datetime as dt
from collections import defaultdict

import pytest

from pulsebook import jobs
from pulsebook.plans.research import research_extract, stored_secret
from pulsebook.plans.scheduling import provider_double_bookings
from pulsebook.plans.views import register_views, view_row_counts
from pulsebook.sources.tables import append_rows, load_db, table_path, write_table
from tests.seed import frames, seed_db


def at(hour: int, minute: int = 0, day: int = 1) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour, minute)


def booking(visit, start, end, provider=1, status="BOOKED"):
    return {"visit_id": visit, "provider_id": provider, "patient_id": 1, "scheduled_start": start, "scheduled_end": end,
            "visit_status": status}


def test_slots_that_share_time_clash(spark):
    db = frames(spark, {"clinical_visit": [
        booking(1, at(9), at(10)), booking(1, at(9), at(10)), booking(1, at(9, 30), at(10, 30)),
        booking(2, at(10), at(11), status=None), booking(3, at(11), at(12)), booking(4, at(8), at(9, 1), status=" cancelled "),
        booking(5, at(9), at(10), provider=2), booking(6, at(23), at(1, day=3)), booking(7, at(0, 15, 2), at(0, 45, 2)),
        booking(8, at(10), None), booking(9, at(11), at(9))]})
    assert {(r.visit_id, r.scheduled_start, r.conflicts) for r in provider_double_bookings(db).collect()} == {
        (1, at(9, 30), 1), (2, at(10), 1), (6, at(23), 1), (7, at(0, 15, 2), 1)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_double_bookings_match_brute_force(spark, request, folder):
    base, slots = request.getfixturevalue(folder), defaultdict(set)
    for r in load_db(spark, base)["clinical_visit"].collect():
        if r.scheduled_start and r.scheduled_end and r.scheduled_end > r.scheduled_start and r.provider_id is not None \
                and r.visit_id is not None and (r.visit_status or "").strip(" ").upper() != "CANCELLED":
            slots[r.provider_id].add((r.visit_id, r.scheduled_start, r.scheduled_end))
    expected = {}
    for provider, own in slots.items():
        for v, s, e in own:
            others = {w for w, s2, e2 in own if w != v and s < e2 and s2 < e}
            if others:
                expected[provider, v, s, e] = len(others)
    assert {tuple(r[:4]): r[4] for r in jobs.provider_double_bookings(spark, base).collect()} == expected


def test_extract_hides_patients_and_keeps_their_visits_together(spark, tmp_path):
    def person(i, birth, sex):
        return {"patient_id": i, "date_of_birth": birth, "sex": sex, "first_name": "Made", "last_name": "Up"}

    def visit(i, patient, start):
        return {"visit_id": i, "patient_id": patient, "visit_start": start}

    db = frames(spark, {
        "patient": [person(1, "2000-02-29", "f"), person(1, "2000-02-30", None), person(2, "1900-01-01", "M"),
                    person(2, "1900-01-01", "F"), person(3, "2025-03-02", " M")],
        "clinical_visit": [visit(1, 1, dt.datetime(2025, 2, 28, 23)), visit(2, 1, at(0)), visit(2, 1, at(0)), visit(3, 2, at(5)),
                           visit(4, 3, at(5)), visit(5, 77, at(5))],
        "diagnosis": [{"diagnosis_id": 1, "icd10_code": "b1"}, {"diagnosis_id": 2, "icd10_code": "A1"},
                      {"diagnosis_id": 3, "icd10_code": "B1"}],
        "visit_diagnosis": [{"visit_id": 1, "diagnosis_id": d} for d in (1, 2, 3, 3, 99)]})
    secret = stored_secret(spark, str(tmp_path / "secret"))
    rows = research_extract(db, secret).collect()
    assert sorted((tuple(r[1:4]) + (tuple(r[4]),) for r in rows), key=str) == sorted([
        (0, 24, "F", ("A1", "B1")), (1, 25, "F", ()), (0, 90, None, ()), (0, None, None, ())], key=str)
    assert len({r.patient_code for r in rows}) == 3
    again = research_extract(db, stored_secret(spark, str(tmp_path / "secret"))).collect()
    assert {r.patient_code for r in again} == {r.patient_code for r in rows}
    other = research_extract(db, stored_secret(spark, str(tmp_path / "other"))).collect()
    assert not {r.patient_code for r in other} & {r.patient_code for r in rows}
    assert secret.first().secret not in research_extract(db, secret)._jdf.queryExecution().toString()


def test_other_sessions_read_shared_views(spark, tmp_path):
    db, store = seed_db(spark), str(tmp_path)
    for name in ("department", "patient", "clinical_visit", "visit_vitals", "invoice"):
        write_table(db[name], table_path(store, name), name)
    register_views(spark, store, shared=True)
    register_views(spark, store, shared=True)
    counts = {r.view_name: r.row_count for r in view_row_counts(spark.newSession()).collect()}
    append_rows(spark, table_path(store, "visit_vitals"), "visit_vitals", db["visit_vitals"].limit(3))
    later = {r.view_name: r.row_count for r in view_row_counts(spark.newSession()).collect()}
    assert later == counts | {"vw_patient_bp_trend": counts["vw_patient_bp_trend"] + 3}
