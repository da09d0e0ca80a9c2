"""The clean load against rule violations found in SQL, and the visit mart against its definition in SQL."""

import duckdb
import pytest

from pulsebook.operators.warehouse import LOAD_ORDER, PLAN_REFERENCES, load_clean_tables, stored_rows
from pulsebook.plans import crosscheck, mart
from pulsebook.schema import spec
from pulsebook.sources.tables import load_db
from tests.compare import assert_same, rows_of, tally

VISIT_MART = """
WITH cover AS (
    SELECT visit_id, arg_max(upper(plan_type), (coalesce(is_primary, false), start_date, -plan_id)) AS plan_type
    FROM clinical_visit v JOIN insurance_coverage c USING (patient_id) JOIN insurance_plan USING (plan_id)
    WHERE c.start_date <= v.visit_start::DATE AND coalesce(c.end_date, DATE '9999-01-01') >= v.visit_start::DATE GROUP BY visit_id)
SELECT v.visit_id, v.patient_id, strftime(visit_start, '%Y-%m'), d.name, upper(pr.role), upper(visit_type), upper(visit_status),
       CASE WHEN visit_start::DATE >= date_of_birth THEN year(visit_start) - year(date_of_birth)
            - (strftime(visit_start, '%m%d') < strftime(date_of_birth, '%m%d'))::INT END,
       plan_type, systolic_bp, diastolic_bp, (SELECT count(*) FROM visit_diagnosis x WHERE x.visit_id = v.visit_id),
       (SELECT count(*) FROM visit_procedure x WHERE x.visit_id = v.visit_id),
       coalesce((SELECT sum(quantity * unit_price) FROM visit_procedure x WHERE x.visit_id = v.visit_id), 0)::DECIMAL(38,2),
       total_amount, paid_amount
FROM clinical_visit v JOIN department d USING (department_id) JOIN provider pr USING (provider_id) JOIN patient p USING (patient_id)
LEFT JOIN cover USING (visit_id) LEFT JOIN visit_vitals USING (visit_id) LEFT JOIN invoice i USING (visit_id)"""

#: Postings and plans that break a rule of their own, references aside.
POSTINGS_AND_PLANS = """
SELECT 'staff_assignment' AS table_name, 'any' AS rule, concat_ws('|', provider_id, department_id, start_date) AS row_key FROM (
    SELECT *, count(*) OVER (PARTITION BY provider_id, department_id, start_date) AS n FROM staff_assignment) WHERE n > 1 OR end_date < start_date
UNION ALL
SELECT 'insurance_plan', 'any', plan_id::VARCHAR FROM (
    SELECT *, count(*) OVER (PARTITION BY plan_id) AS n, count(*) OVER (PARTITION BY lower(payer_name), lower(plan_name)) AS m FROM insurance_plan)
WHERE n > 1 OR m > 1 OR plan_type IS NULL OR upper(plan_type) NOT IN ('PUBLIC', 'PRIVATE', 'SELF_PAY')"""


def expected_counts(base: str) -> dict[str, tuple]:
    """Outcomes by table: rows with a violated key are broken, then references are followed from parents to children."""
    con, out = duckdb.connect(), {}
    for table in LOAD_ORDER:
        latest = ("QUALIFY rank() OVER (PARTITION BY invoice_id ORDER BY paid_amount DESC NULLS LAST, paid_at DESC NULLS LAST) = 1"
                  if table == "invoice" else "")
        con.execute(f"CREATE TABLE {table} AS SELECT * FROM (SELECT DISTINCT * FROM '{base}/{table}.parquet') {latest}")
    audit = crosscheck.statement("integrity_audit").strip().rstrip(";")
    con.execute(f"CREATE TABLE violated AS SELECT DISTINCT table_name, row_key FROM (SELECT * FROM ({audit}) UNION ALL {POSTINGS_AND_PLANS}) "
                "WHERE rule NOT LIKE 'foreign_key%'")
    for table in LOAD_ORDER:
        received = con.execute(f"SELECT count(*) FROM '{base}/{table}.parquet'").fetchone()[0]
        key = " || '|' || ".join(f"coalesce({c}::VARCHAR, '')" if spec(table).column(c).dtype.typeName() != "timestamp_ntz"
                                 else f"strftime({c}, '%Y-%m-%d %H:%M:%S')" for c in spec(table).primary_key)
        kept = " AND ".join(["true", *(f"({r.column} IS NULL OR {r.column} IN (SELECT {r.parent_column} FROM {r.parent}))"
                                       for r in (*spec(table).references, *PLAN_REFERENCES.get(table, ())))])
        count = lambda: con.execute(f"SELECT count(*) FROM {table}").fetchone()[0]
        rows = count()
        con.execute(f"DELETE FROM {table} WHERE {key} IN (SELECT row_key FROM violated WHERE table_name = '{table}')")
        sound = count()
        con.execute(f"DELETE FROM {table} WHERE NOT ({kept})")
        out[table] = (received, rows - sound, sound - count(), count())
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_clean_load_and_mart(spark, request, folder, tmp_path):
    base = request.getfixturevalue(folder)
    summary = load_clean_tables(spark, load_db(spark, base), str(tmp_path))
    assert {r[0]: tuple(r[1:]) for r in summary.collect()} == expected_counts(base)
    stored = {t: stored_rows(spark, str(tmp_path), t) for t in LOAD_ORDER}
    con = duckdb.connect()
    for table in LOAD_ORDER:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{tmp_path}/{table}/outcome=stored/*.parquet')")
    assert_same(rows_of(mart.visit_mart(stored)), tally(con.execute(VISIT_MART).fetchall()), folder)
