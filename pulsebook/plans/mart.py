"""A wide table of visits for dashboards: everything that reports ask of a visit, in one row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsebook.functions import age_in_years, cast_to, month_label

Db = Mapping[str, DataFrame]

COLUMNS = ("visit_id bigint, patient_id bigint, visit_month string, department_name string, provider_role string, visit_type string, "
           "visit_status string, age int, plan_type string, systolic_bp smallint, diastolic_bp smallint, diagnoses bigint, "
           "procedures bigint, charged_amount decimal(38,2), billed_amount decimal(10,2), paid_amount decimal(10,2)")


def _plan_types(visits: DataFrame, coverage: DataFrame, plans: DataFrame) -> DataFrame:
    """The plan type of the coverage in force at each visit that has one: primary first, then the latest, then the smallest plan."""
    days = visits.select("visit_id", "patient_id", F.to_date("visit_start").alias("day"))
    best = F.max(F.struct(F.coalesce("is_primary", F.lit(False)), F.col("start_date"), (-F.col("plan_id")).alias("plan"))).alias("best")
    in_force = (F.col("start_date") <= F.col("day")) & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("day")))
    chosen = days.join(coverage, "patient_id").where(in_force).groupBy("visit_id").agg(best)
    return (chosen.select("visit_id", (-F.col("best.plan")).alias("plan_id"))
            .join(plans.select("plan_id", F.upper("plan_type").alias("plan_type")), "plan_id").drop("plan_id"))


def visit_mart(db: Db) -> DataFrame:
    """One row for each visit of clean tables, whose keys occur once.

    Ages are NULL for visits before the birth. Counts and charges are 0 without rows; bills are NULL without an invoice.
    """
    visits = db["clinical_visit"]
    places = db["department"].select("department_id", F.col("name").alias("department_name"))
    staff = db["provider"].select("provider_id", F.upper("role").alias("provider_role"))
    people = db["patient"].select("patient_id", "date_of_birth")
    readings = db["visit_vitals"].select("visit_id", "systolic_bp", "diastolic_bp")
    found = db["visit_diagnosis"].groupBy("visit_id").agg(F.count(F.lit(1)).alias("diagnoses"))
    done = db["visit_procedure"].groupBy("visit_id").agg(
        F.count(F.lit(1)).alias("procedures"), F.sum(F.col("quantity") * F.col("unit_price")).alias("charged_amount"))
    bills = db["invoice"].select("visit_id", F.col("total_amount").alias("billed_amount"), "paid_amount")
    wide = visits.join(places, "department_id", "left").join(staff, "provider_id", "left").join(people, "patient_id", "left")
    for part in (_plan_types(visits, db["insurance_coverage"], db["insurance_plan"]), readings, found, done, bills):
        wide = wide.join(part, "visit_id", "left")
    day = F.to_date("visit_start")
    out = wide.withColumns({
        "visit_month": month_label("visit_start"), "visit_type": F.upper("visit_type"), "visit_status": F.upper("visit_status"),
        "age": F.when(day >= F.col("date_of_birth"), age_in_years("date_of_birth", day)),
        **{c: F.coalesce(c, F.lit(0)) for c in ("diagnoses", "procedures", "charged_amount")}})
    return cast_to(out, COLUMNS)
