"""Insurance coverage against visits: the coverage in force at each visit, uncovered visits,
and overlapping primary coverage periods.

"In force" is an interval condition: same patient, start_date on or before the visit's date
and end_date open or on or after it. Visits are joined to coverage on ``patient_id`` (an
equi-join, so Spark can hash- or sort-merge it and split a hot patient with adaptive skew
handling) and the date range is a condition on that join.

Overlap counting uses an event sweep instead of pairing periods: for each patient,
overlapping pairs = all pairs - pairs where one period ends strictly before the other starts,
and the latter is a running count of end events seen before each start event (computed per
patient and year, stitched across years).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsebook.functions import month_label
from pulsebook.operators.sequences import running_sum

Db = Mapping[str, DataFrame]


def _in_force(visits: DataFrame, coverage: DataFrame, how: str = "left") -> DataFrame:
    c = coverage.select(F.col("patient_id").alias("_c_patient"), "plan_id", "member_id",
                        "start_date", "end_date", "is_primary").distinct()
    day = F.to_date("visit_start")
    cond = ((visits["patient_id"] == c["_c_patient"]) & (c["start_date"] <= day)
            & (c["end_date"].isNull() | (c["end_date"] >= day)))
    return visits.join(c, cond, how)


def coverage_at_visit(db: Db) -> DataFrame:
    """Per visit: the coverage rows in force and the chosen plan and member.

    Choice: primary first, then latest start_date, smallest plan_id, smallest member_id with
    NULL last — a ``min`` over an ordering struct, so no per-visit sort.
    """
    visits = db["clinical_visit"].select("visit_id", "patient_id", "visit_start").distinct()
    j = _in_force(visits, db["insurance_coverage"])
    matched = F.col("_c_patient").isNotNull()
    pick = F.struct(
        (~F.col("is_primary")).alias("_not_primary"),
        (-F.datediff("start_date", F.lit("1970-01-01"))).alias("_neg_start"),
        F.col("plan_id").alias("_plan"),
        F.col("member_id").isNull().alias("_member_null"),
        F.col("member_id").alias("_member"))
    g = (j.groupBy("visit_id", "patient_id", "visit_start")
         .agg(F.count_if(matched).alias("covering_rows"),
              F.min(F.when(matched, pick)).alias("_best")))
    return g.select("visit_id", "patient_id", "visit_start", "covering_rows",
                    F.col("_best._plan").alias("plan_id"), F.col("_best._member").alias("member_id"))


def uncovered_visits(db: Db) -> DataFrame:
    """Per department and visit month: visits, visits with a row not covered, and the share."""
    visits = (db["clinical_visit"].select("visit_id", "patient_id", "department_id", "visit_start")
              .distinct())
    j = _in_force(visits, db["insurance_coverage"])
    per_row = (j.groupBy("visit_id", "patient_id", "department_id", "visit_start")
               .agg(F.count_if(F.col("_c_patient").isNotNull()).alias("_cover")))
    # One row per (department, month, visit): uncovered when any of its rows is.
    per_visit = (per_row.groupBy("department_id", month_label("visit_start").alias("visit_month"), "visit_id")
                 .agg(F.max((F.col("_cover") == 0).cast("int")).alias("_uncovered")))
    g = (per_visit.groupBy("department_id", "visit_month")
         .agg(F.count("visit_id").alias("visits"),
              F.sum(F.when(F.col("visit_id").isNotNull(), F.col("_uncovered"))).alias("uncovered")))
    return g.withColumn("uncovered", F.coalesce("uncovered", F.lit(0))).withColumn(
        "uncovered_share", F.try_divide(F.col("uncovered").cast("double"), F.col("visits")))


def overlapping_coverage(db: Db) -> DataFrame:
    """Patients whose distinct primary periods overlap, with the number of overlapping pairs."""
    periods = (db["insurance_coverage"].where(F.col("is_primary"))
               .select("patient_id", "plan_id", "member_id", "start_date", "end_date", "is_primary")
               .distinct()
               .where(F.col("start_date").isNotNull()
                      & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))))
    n = periods.groupBy("patient_id").agg(F.count(F.lit(1)).alias("_n"))
    # Events: a start (kind 0) sorts before an end (kind 1) on the same day, so a period ending
    # on the day another starts still overlaps it.
    events = (periods.select("patient_id", F.col("start_date").alias("_day"), F.lit(0).alias("_kind"))
              .unionByName(periods.where(F.col("end_date").isNotNull())
                           .select("patient_id", F.col("end_date").alias("_day"), F.lit(1).alias("_kind"))))
    swept = running_sum(events, ["patient_id"], ["_day", "_kind"], F.year("_day"), "_kind", "_ends_so_far")
    disjoint = (swept.where(F.col("_kind") == 0).groupBy("patient_id")
                .agg(F.sum("_ends_so_far").alias("_disjoint")))
    out = (n.join(disjoint, "patient_id")
           .select("patient_id",
                   (F.col("_n") * (F.col("_n") - 1) / 2 - F.col("_disjoint")).cast("long")
                   .alias("overlapping_pairs"))
           .where(F.col("overlapping_pairs") > 0))
    return out
