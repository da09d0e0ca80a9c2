"""The nightly reporting run: validate the raw tables, then compute every report and write
each to its own folder, replacing the previous run's output whole.

Layout under ``out_root``: each run writes the tables that break no rule, and the violation list under ``_audit``, to a new
folder ``load/run-<id>``, so a table that has become dirty is missing there and never taken from an earlier run;
``reports/<name>/`` holds each report; ``run_summary/`` holds the row count of every report. Re-running
on the same input rewrites the reports with the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from pulsebook.operators.load import load_tables
from pulsebook.plans import reports
from pulsebook.sources.tables import new_version_dir

AS_OF = "2026-01-01"

REPORTS: dict[str, Callable[[Mapping[str, DataFrame]], DataFrame]] = {
    "department_monthly_billing": reports.department_monthly_billing,
    "patient_bp_trend": reports.patient_bp_trend,
    "department_revenue_risk": reports.department_revenue_risk,
    "patient_utilization": reports.patient_utilization,
    "above_average_procedures": reports.above_average_procedures,
    "latest_diagnosis": reports.latest_diagnosis,
    "top_billed_visits": reports.top_billed_visits,
    "patient_outstanding": reports.patient_outstanding,
    "monthly_department_revenue": reports.monthly_department_revenue,
    "patient_ages": lambda db: reports.patient_ages(db, as_of=AS_OF),
}


def reporting_run(spark: SparkSession, db: Mapping[str, DataFrame], out_root: str) -> DataFrame:
    """Run the validated load, then every report over the tables as given.

    Returns one row per report: report_name and row_count, counted from the written folder.
    """
    out_root = out_root.rstrip("/")
    load_tables(db, new_version_dir(f"{out_root}/load", "run"))
    rows = []
    for name, build in REPORTS.items():
        path = f"{out_root}/reports/{name}"
        build(db).write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count()))
    summary = spark.createDataFrame(rows, "report_name string, row_count bigint")
    summary.coalesce(1).write.mode("overwrite").parquet(f"{out_root}/run_summary")
    return spark.read.parquet(f"{out_root}/run_summary")
