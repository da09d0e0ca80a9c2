"""Tables stored in parts: changes leave other parts alone, and deliveries replace themselves."""

import os
import uuid
from decimal import Decimal

import pytest

from pulsebook.operators import referential
from pulsebook.schema import spec
from pulsebook.sources.parted import PartedTables, by_keys, by_month
from tests.seed import seed_db


@pytest.fixture
def store(spark, tmp_path):
    return PartedTables(spark, f"clinic_{uuid.uuid4().hex[:8]}", str(tmp_path))


def rows_by_part(store, table):
    return {part: sorted(map(str, store.spark.read.parquet(folder).collect())) for part, folder in store.parts(table).items()}


def test_deletes_rewrite_only_touched_parts(spark, store):
    db = seed_db(spark)
    tables = ["clinical_visit", "visit_vitals", "visit_diagnosis", "visit_procedure", "invoice"]
    for table in tables:
        store.create(table, db[table], by_keys("visit_id", 4))
    before = {t: store.parts(t) for t in tables}
    gone = spark.createDataFrame([(6,)], "visit_id long")
    summary = {r.table_name: (r.rows_removed, r.rows_left) for r in referential.delete(store, "clinical_visit", gone).summary.collect()}
    assert summary == {"clinical_visit": (1, 11), "visit_vitals": (1, 9), "visit_diagnosis": (1, 11), "visit_procedure": (2, 16),
                       "invoice": (0, 8)}
    for table in tables:
        changed = {p for p, folder in store.parts(table).items() if folder != before[table][p]}
        assert changed == (set() if table == "invoice" else {"1"})
        kept = db[table].where("visit_id <> 6") if table != "invoice" else db[table]
        assert sorted(map(str, store[table].collect())) == sorted(map(str, kept.collect()))
    again = referential.delete(store, "clinical_visit", gone).summary.collect()
    assert all(r.rows_removed == 0 for r in again)


def test_key_changes_move_rows_between_parts(spark, store):
    db = seed_db(spark)
    for table in ("clinical_visit", "invoice"):
        store.create(table, db[table], by_keys("visit_id", 4))
    mapping = spark.createDataFrame([(1, 101), (2, 1), (8, 6008)], "old long, new long")
    whole = referential.rekey({t: db[t] for t in ("clinical_visit", "invoice")}, "clinical_visit", mapping, store.location + "/whole")
    parted = referential.rekey(store, "clinical_visit", mapping)
    for table in ("clinical_visit", "invoice"):
        assert sorted(map(str, store[table].collect())) == sorted(map(str, whole.tables[table].collect()))
    assert sorted(parted.summary.collect()) == sorted(whole.summary.collect())
    assert {"25", "1502"} <= set(store.parts("clinical_visit"))


def test_cleared_references_join_those_without_one(spark, store):
    line = [(i, 1, "OTHER", "made up", 1, Decimal("25.00"), procedure) for i, procedure in enumerate([4, None, 1, 4])]
    store.create("procedure_master", seed_db(spark)["procedure_master"], by_keys("procedure_id", 2))
    store.create("invoice_line", spark.createDataFrame(line, spec("invoice_line").schema), by_keys("procedure_id", 2))
    referential.delete(store, "procedure_master", spark.createDataFrame([(4,)], "procedure_id long"))
    assert {r.invoice_line_id: r.procedure_id for r in store["invoice_line"].collect()} == {0: None, 1: None, 2: 1, 3: None}


def test_a_month_is_replaced_however_often_it_is_sent(spark, store):
    visits = seed_db(spark)["clinical_visit"]
    store.create("clinical_visit", visits, by_month("visit_start"))
    month, *others = sorted(store.parts("clinical_visit"))
    before = rows_by_part(store, "clinical_visit")
    sent = visits.where(f"{by_month('visit_start')} = '{month}'").limit(1).withColumn("notes", visits.visit_type)
    for _ in range(2):
        store.replace("clinical_visit", month, sent)
        after = rows_by_part(store, "clinical_visit")
        assert len(after[month]) == 1 and {p: after[p] for p in others} == {p: before[p] for p in others}
    store.replace("clinical_visit", month, sent.limit(0))
    assert sorted(store.parts("clinical_visit")) == others


def test_part_names_are_plain(spark, store):
    store.create("department")
    with pytest.raises(ValueError):
        store.replace("department", "x'/../y", seed_db(spark)["department"])
    assert store["department"].count() == 0 and not os.path.exists(f"{store.location}/y")
