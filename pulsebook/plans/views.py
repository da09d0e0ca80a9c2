"""Named views of the monthly billing and the blood-pressure reports over stored tables.

A view names the folders of its tables and holds no rows. Each read lists those folders anew, so rows appended since
then are in it. Registering a view again replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsebook.sources.tables import table_path

VIEWS = {
    "vw_department_monthly_billing": """
        WITH placed AS (
            SELECT visit_id, department_id, substring(visit_start, 1, 7) AS billing_month FROM {clinical_visit}
        ), named AS (
            SELECT visit_id, billing_month, name AS department_name FROM placed JOIN {department} USING (department_id)
        )
        SELECT department_name, billing_month, count(DISTINCT invoice_id) AS total_invoices,
               sum(total_amount) AS total_billed_amount, sum(paid_amount) AS total_paid_amount
        FROM {invoice} JOIN named USING (visit_id)
        GROUP BY ALL""",
    "vw_patient_bp_trend": """
        WITH person AS (SELECT patient_id, first_name || ' ' || last_name AS patient_name FROM {patient}),
             reading AS (SELECT visit_id, systolic_bp, diastolic_bp FROM {visit_vitals})
        SELECT patient_id, patient_name, visit_id, visit_start AS visit_date, systolic_bp, diastolic_bp
        FROM reading JOIN {clinical_visit} USING (visit_id) JOIN person USING (patient_id)""",
}
TABLES = ("department", "patient", "clinical_visit", "visit_vitals", "invoice")


def register_views(spark: SparkSession, base: str, shared: bool = False) -> list[str]:
    """Create or replace both views over the tables stored under ``base``.

    Shared views are kept in the catalog's current database: every session of that catalog reads them, and they
    outlive this one. Others belong to this session alone.
    """
    kind = "VIEW" if shared else "TEMPORARY VIEW"
    stored = {name: f"parquet.`{table_path(base, name)}`" for name in TABLES}
    for name, query in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE {kind} {name} AS {query.format(**stored)}")
    return list(VIEWS)


def view_row_counts(spark: SparkSession) -> DataFrame:
    """One row per view: its name and the rows a read of it returns now."""
    rows = [(name, spark.table(name).count()) for name in VIEWS]
    return spark.createDataFrame(rows, "view_name string, row_count bigint")
