"""Loading, referential actions, key assignment, upserts, quarantine, views and round trips."""

import datetime as dt
import os
import tempfile
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pulsebook.functions import current_invoice_order
from pulsebook.operators import referential
from pulsebook.operators.dedup import upsert
from pulsebook.operators.quarantine import split_visits
from pulsebook.plans import building_blocks, reports
from pulsebook.plans.views import register_views, view_row_counts
from pulsebook.schema import TABLE_NAMES, spec
from pulsebook.sources.tables import load_db, write_tables
from tests.seed import seed_db


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="pulsebook-op-")


def test_restrict_blocks_and_cascade_removes_children(spark):
    db = seed_db(spark)
    root = _scratch()
    billed = spark.createDataFrame([(1,)], "visit_id long")
    with pytest.raises(referential.RestrictViolation):
        referential.delete(db, "clinical_visit", billed, root)
    assert not os.listdir(root)
    unbilled = spark.createDataFrame([(6,)], "visit_id long")
    result = referential.delete(db, "clinical_visit", unbilled, root)
    summary = {r.table_name: (r.rows_removed, r.rows_left) for r in result.summary.collect()}
    assert summary == {"clinical_visit": (1, 11), "visit_vitals": (1, 9), "visit_diagnosis": (1, 11),
                       "visit_procedure": (2, 16), "invoice": (0, 8)}
    blocked = referential.blocked_deletes(db, "patient", spark.createDataFrame([(1,), (99,)], "patient_id long"))
    assert [tuple(r) for r in blocked.collect()] == [(1, "clinical_visit", 2)]


def test_set_null_keeps_lines(spark):
    db = seed_db(spark)
    line = spark.createDataFrame([(1, 1, "OTHER", "extra", 1, Decimal("25.00"), 4)], spec("invoice_line").schema)
    db = db.with_table("invoice_line", line)
    used = db["visit_procedure"].select("procedure_id")
    free = db["procedure_master"].select("procedure_id").join(used, "procedure_id", "left_anti")
    assert sorted(r.procedure_id for r in free.collect()) == [4]
    result = referential.delete(db, "procedure_master", free, _scratch())
    lines = result.tables["invoice_line"].collect()
    assert len(lines) == 1 and lines[0].procedure_id is None and lines[0].unit_price == Decimal("25.00")
    assert result.tables["procedure_master"].count() == 3


def test_rekey_rejects_clash_and_carries_new_keys(spark):
    db = seed_db(spark)
    clash = spark.createDataFrame([(1, 2)], "old long, new long")
    with pytest.raises(referential.KeyClash):
        referential.rekey(db, "clinical_visit", clash, _scratch())
    merge = spark.createDataFrame([(1, 100), (2, 100)], "old long, new long")
    with pytest.raises(referential.KeyClash):
        referential.rekey(db, "clinical_visit", merge, _scratch())
    split = spark.createDataFrame([(1, 100), (1, 101)], "old long, new long")
    with pytest.raises(referential.KeyClash):
        referential.rekey(db, "clinical_visit", split, _scratch())
    swap = spark.createDataFrame([(1, 2), (2, 1)], "old long, new long")
    ok = referential.rekey(db, "clinical_visit", swap, _scratch())
    changed = {r.table_name: r.rows_changed for r in ok.summary.collect()}
    assert changed == {"clinical_visit": 2, "visit_vitals": 2, "visit_diagnosis": 2, "visit_procedure": 3,
                       "invoice": 2}
    inv = {r.invoice_id: r.visit_id for r in ok.tables["invoice"].collect()}
    assert inv[1] == 2 and inv[2] == 1


def test_upsert_keeps_whole_current_rows_and_is_incremental(spark, sf001):
    inv = load_db(spark, sf001)["invoice"]
    order = current_invoice_order(*spec("invoice").column_names)
    merged = upsert(None, inv, "invoice_id", order)
    rows = merged.collect()
    assert len(rows) == inv.select("invoice_id").distinct().count()
    assert set(map(tuple, rows)) <= set(map(tuple, inv.collect()))
    early, late = inv.where("issued_at < '2025-01-01'"), inv.where("NOT (issued_at < '2025-01-01')")
    step = upsert(upsert(None, early, "invoice_id", order), late, "invoice_id", order)
    assert sorted(map(tuple, step.collect())) == sorted(map(tuple, rows))
    by_id = Counter(r.invoice_id for r in rows)
    assert max(by_id.values()) == 1


def test_quarantine_splits_every_row(spark, sf001):
    visits = load_db(spark, sf001)["clinical_visit"]
    out = _scratch() + "/split"
    result = split_visits(visits, out)
    assert result.count() == visits.count()
    broken = result.where(F.size("broken_rules") > 0)
    assert spark.read.parquet(f"{out}/status=quarantined").count() == broken.count() > 0
    assert spark.read.parquet(f"{out}/status=clean").count() == visits.count() - broken.count()
    for r in broken.limit(50).collect():
        assert r.broken_rules == sorted(r.broken_rules)


def test_views_follow_their_tables(spark):
    db, base = seed_db(spark), _scratch()
    for name in ("department", "patient", "clinical_visit", "visit_vitals", "invoice"):
        db[name].write.parquet(f"{base}/{name}.parquet")
    register_views(spark, base)
    assert {tuple(r) for r in view_row_counts(spark).collect()} == {("vw_department_monthly_billing", 8), ("vw_patient_bp_trend", 10)}
    billing = {tuple(r) for r in spark.table("vw_department_monthly_billing").collect()}
    assert billing == {tuple(r) for r in reports.department_monthly_billing(db).collect()}
    db["visit_vitals"].limit(3).write.mode("append").parquet(f"{base}/visit_vitals.parquet")
    assert spark.table("vw_patient_bp_trend").count() == 13


def test_repeated_rows_do_not_inflate_counts(spark):
    db = seed_db(spark)
    twice = db.with_table("patient", db["patient"].unionAll(db["patient"]))
    assert {r.visits for r in building_blocks.agg_count(twice).collect()} == {2}
    twice = db.with_table("clinical_visit", db["clinical_visit"].unionAll(db["clinical_visit"]))
    assert sum(r.performed for r in building_blocks.top_k_per_group(twice).collect()) == 18


def test_open_invoices_in_any_spelling_need_follow_up(spark):
    db = seed_db(spark)
    paid = db["invoice"].where("paid_amount = 60").withColumn("invoice_status", F.lit(" open"))
    assert building_blocks.filter_compare(db.with_table("invoice", paid)).count() == 1


def test_quarantine_of_no_visits(spark):
    assert split_visits(seed_db(spark)["clinical_visit"].limit(0), _scratch() + "/none").count() == 0


def test_write_tables_round_trip(spark, odd):
    db = load_db(spark, odd)
    back = write_tables(spark, db, "pulsebook_roundtrip", _scratch())
    for t in TABLE_NAMES:
        assert back[t].schema == spec(t).schema
        assert Counter(map(tuple, back[t].collect())) == Counter(map(tuple, db[t].collect())), t
    again = write_tables(spark, db, "pulsebook_roundtrip", _scratch(), names=["department"])
    assert again["department"].count() == db["department"].count()
