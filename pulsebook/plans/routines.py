"""Routines that anyone can call by name from SQL: a patient's age, and the monthly revenue between two dates.

They are SQL functions of a catalog namespace over stored tables, so every session of that catalog has them, and the optimizer
sees through each call. Publishing again replaces them. A call lists the tables' folders anew and sees rows stored since then.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from pulsebook.functions.columns import ISO_DATE_TEXT
from pulsebook.sources.tables import table_path

AGE = "fn_patient_age_years"
REVENUE = "sp_monthly_department_revenue"
TABLES = ("department", "patient", "clinical_visit", "invoice")

ROUTINES = {
    AGE: f"""(wanted BIGINT, as_of DATE DEFAULT current_date()) RETURNS INT
        COMMENT 'Completed years of a patient; NULL if unknown or if registrations disagree'
        RETURN (
            WITH born AS (
                SELECT patient_id, CASE WHEN date_of_birth RLIKE '{ISO_DATE_TEXT}' THEN try_to_date(date_of_birth, 'yyyy-MM-dd') END AS born
                FROM {{patient}}
            ), aged AS (
                SELECT patient_id, year(as_of) - year(born)
                       - if(100 * month(as_of) + day(as_of) < 100 * month(born) + day(born), 1, 0) AS age FROM born
            )
            SELECT CASE WHEN min(age) = max(age) THEN min(age) END FROM aged WHERE patient_id = wanted)""",
    REVENUE: """(start_date DATE, end_date DATE)
        RETURNS TABLE (department_name STRING, billing_month STRING, total_invoices BIGINT, total_billed_amount DECIMAL(20,2),
                       total_paid_amount DECIMAL(20,2))
        COMMENT 'Billing by department and visit month, for visits from one date to another, both included'
        RETURN
            WITH placed AS (
                SELECT visit_id, department_id, date_format(visit_start, 'yyyy-MM') AS billing_month FROM {clinical_visit}
                WHERE visit_start >= start_date AND visit_start < date_add(end_date, 1)
            ), named AS (
                SELECT visit_id, billing_month, name AS department_name FROM placed JOIN {department} USING (department_id)
            )
            SELECT department_name, billing_month, count(DISTINCT invoice_id), sum(total_amount), sum(paid_amount)
            FROM {invoice} JOIN named USING (visit_id)
            GROUP BY department_name, billing_month""",
}


def publish_routines(spark: SparkSession, namespace: str, base: str) -> list[str]:
    """Create or replace both routines in a namespace, over the tables stored under ``base``.

    Table functions take no namespace in a call: say ``USE namespace`` first.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    for name, body in ROUTINES.items():
        for table in TABLES:
            body = body.replace(f"{{{table}}}", f"parquet.`{table_path(base, table)}`")
        spark.sql(f"CREATE OR REPLACE FUNCTION `{namespace}`.{name} {body}")
    return list(ROUTINES)
