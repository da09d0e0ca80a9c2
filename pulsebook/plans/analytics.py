"""Operational analytics over the clinic tables: billing reconciliation and receivables,
payments, rollups and running totals, procedure pricing and mix, provider workload, visit
outcomes and punctuality, blood-pressure change, diagnosis prevalence and co-occurrence,
return visits, care episodes, cohort retention and daily census.

Every function takes ``db`` (table name -> ``DataFrame``) and returns a planned
``DataFrame``. The shapes Spark runs well are preferred throughout:

* aggregate before joining or windowing, so windows run over per-day or per-month rows, not
  raw visits;
* pick "current" rows with a grouped ``max`` over an ordering struct (a partial aggregate)
  rather than a sort of each group;
* conditional aggregates instead of pivots, so a category breakdown is one pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsebook.functions import (
    cast_to,
    current_invoice_order,
    full_name,
    month_label,
    norm_text,
    ntz_literal,
)
from pulsebook.operators.sequences import next_row, previous_row, running_sum
from pulsebook.plans.reports import _billing_rows, _monthly_billing, exact_mean
from pulsebook.schema import PROCEDURE_CATEGORIES

Db = Mapping[str, DataFrame]

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000


def _date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in minutes, fractions kept (exact microsecond difference)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e).cast("double") / MICROS_PER_MINUTE


def days_between(start: str | Column, end: str | Column) -> Column:
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e).cast("double") / MICROS_PER_DAY


def current_invoices(db: Db, *details: str) -> DataFrame:
    """One row per invoice_id: visit, times and amounts of its current version, and its ``details`` columns.

    Current means greatest paid_amount, then latest paid_at (NULL earliest), latest issued_at,
    smallest total_amount, smallest visit_id, greatest details. The ordering struct holds all of these, so
    each value travels once.
    """
    best = db["invoice"].groupBy("invoice_id").agg(F.max(current_invoice_order(*details)).alias("_best"))
    return best.select("invoice_id", (-F.col("_best._neg_visit")).alias("visit_id"), F.col("_best._issued").alias("issued_at"),
                       (-F.col("_best._neg_total")).alias("total_amount"), F.col("_best._paid").alias("paid_amount"),
                       F.col("_best._paid_at").alias("paid_at"), *[F.col(f"_best.{c}") for c in details])


# --------------------------------------------------------------------- billing


def invoice_line_reconciliation(db: Db) -> DataFrame:
    """Invoices whose lines (quantity x unit price, all lines counted) do not add up to the
    invoice total; an invoice without lines has a line total of 0."""
    lines = (db["invoice_line"]
             .groupBy("invoice_id")
             .agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("line_total")))
    inv = db["invoice"].select("invoice_id", "total_amount").distinct()
    out = (inv.join(lines, "invoice_id", "left")
           .withColumn("line_total", F.coalesce("line_total", F.lit(0)).cast("decimal(38,2)"))
           .where(F.col("total_amount") != F.col("line_total"))
           .withColumn("difference", F.col("total_amount") - F.col("line_total")))
    return cast_to(out, "invoice_id bigint, total_amount decimal(10,2), line_total decimal(38,2), "
                        "difference decimal(38,2)")


def unbilled_visits(db: Db) -> DataFrame:
    """Completed visits (status compared trimmed and case-blind) that no invoice bills."""
    v = db["clinical_visit"].where(norm_text("visit_status") == "COMPLETED")
    billed = db["invoice"].select("visit_id").where(F.col("visit_id").isNotNull())
    out = (v.join(billed, "visit_id", "left_anti")
           .select("visit_id", "patient_id", "department_id", "visit_start").distinct())
    return cast_to(out, "visit_id bigint, patient_id bigint, department_id bigint, "
                        "visit_start timestamp_ntz")


def receivables_aging(db: Db, as_of="2026-01-01") -> DataFrame:
    """Outstanding balances of current invoices per department and age bucket on ``as_of``."""
    day = F.lit(_date(as_of))
    cur = current_invoices(db)
    cur = cur.where((F.col("total_amount") - F.col("paid_amount") > 0)
                    & (F.to_date("issued_at") <= day))
    age = F.datediff(day, F.to_date("issued_at"))
    bucket = (F.when(age <= 30, "0-30").when(age <= 60, "31-60").when(age <= 90, "61-90")
              .otherwise("91+"))
    depts = db["clinical_visit"].select("visit_id", "department_id").distinct()
    out = (cur.join(depts, "visit_id", "left")
           .groupBy("department_id", bucket.alias("aging_bucket"))
           .agg(F.count_distinct("invoice_id").alias("invoices"),
                F.sum(F.col("total_amount") - F.col("paid_amount")).alias("outstanding")))
    return cast_to(out, "department_id bigint, aging_bucket string, invoices bigint, "
                        "outstanding decimal(38,2)")


def payer_mix_monthly(db: Db) -> DataFrame:
    """Money received per payment month, payer type and method, from current invoices."""
    cur = current_invoices(db, "invoice_status", "payment_method", "payer_type").where((F.col("paid_amount") > 0) & F.col("paid_at").isNotNull())
    out = (cur.groupBy(month_label("paid_at").alias("paid_month"),
                       norm_text("payer_type").alias("payer_type"),
                       norm_text("payment_method").alias("payment_method"))
           .agg(F.count_distinct("invoice_id").alias("invoices"),
                F.sum("paid_amount").alias("paid_total")))
    return cast_to(out, "paid_month string, payer_type string, payment_method string, "
                        "invoices bigint, paid_total decimal(38,2)")


def billing_rollup(db: Db) -> DataFrame:
    """Monthly department billing with department subtotals and a grand total (ROLLUP)."""
    rows = _billing_rows(db).withColumn("billing_month", month_label("visit_start"))
    g = (rows.rollup("department_name", "billing_month")
         .agg(F.count_distinct("invoice_id").alias("total_invoices"),
              F.sum("total_amount").alias("total_billed_amount"),
              F.sum("paid_amount").alias("total_paid_amount"),
              F.grouping_id().alias("_gid")))
    level = F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 1, "department").otherwise("total")
    out = g.withColumn("level", level)
    return cast_to(out, "level string, department_name string, billing_month string, "
                        "total_invoices bigint, total_billed_amount decimal(38,2), "
                        "total_paid_amount decimal(38,2)")


def cumulative_department_revenue(db: Db) -> DataFrame:
    """Each department's monthly billed amount and its running total in month order.

    The window runs over the monthly aggregate (one row per department and month), never
    over raw invoices.
    """
    monthly = _monthly_billing(_billing_rows(db)).select(
        "department_name", "billing_month", F.col("total_billed_amount").alias("monthly_billed"))
    w = (Window.partitionBy("department_name").orderBy("billing_month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = monthly.withColumn("cumulative_billed", F.sum("monthly_billed").over(w))
    return cast_to(out, "department_name string, billing_month string, "
                        "monthly_billed decimal(38,2), cumulative_billed decimal(38,2)")


# ------------------------------------------------------------------- procedures


def procedure_price_variance(db: Db) -> DataFrame:
    """Spread of charged prices per procedure against its list price."""
    pm = db["procedure_master"].select("procedure_id", "proc_code", "base_price")
    rows = db["visit_procedure"].select("procedure_id", "unit_price").join(pm, "procedure_id")
    out = (rows.groupBy("procedure_id", "proc_code", "base_price")
           .agg(F.count(F.lit(1)).alias("charges"),
                F.min("unit_price").alias("min_unit_price"),
                F.max("unit_price").alias("max_unit_price"),
                F.round(exact_mean(F.sum("unit_price"), F.count("unit_price")), 6).alias("mean_unit_price"),
                (F.count_if(F.col("unit_price") != F.col("base_price")) / F.count(F.lit(1)))
                .alias("off_base_share")))
    return cast_to(out, "procedure_id bigint, proc_code string, base_price decimal(10,2), "
                        "charges bigint, min_unit_price decimal(10,2), max_unit_price decimal(10,2), "
                        "mean_unit_price decimal(14,6), off_base_share double")


def procedure_mix_by_department(db: Db) -> DataFrame:
    """Procedures performed per department, one count column per category (one pass of
    conditional counts instead of a pivot)."""
    depts = db["clinical_visit"].select("visit_id", "department_id").distinct()
    cats = db["procedure_master"].select("procedure_id", norm_text("category").alias("_cat"))
    rows = (db["visit_procedure"].select("visit_id", "procedure_id")
            .join(depts, "visit_id").join(cats, "procedure_id", "left"))
    counts = [F.count_if(F.col("_cat") == c).alias(c.lower()) for c in PROCEDURE_CATEGORIES]
    unmatched = F.count_if(F.col("_cat").isNull() | ~F.col("_cat").isin(*PROCEDURE_CATEGORIES))
    out = rows.groupBy("department_id").agg(*counts, unmatched.alias("unmatched"))
    return cast_to(out, "department_id bigint, consult bigint, ecg bigint, echo bigint, "
                        "stress_test bigint, holter bigint, other bigint, unmatched bigint")


# ---------------------------------------------------------------------- visits


def provider_monthly_workload(db: Db) -> DataFrame:
    """Visits, distinct patients and completed visits per provider and visit month."""
    v = db["clinical_visit"]
    done = norm_text("visit_status") == "COMPLETED"
    g = (v.groupBy("provider_id", month_label("visit_start").alias("visit_month"))
         .agg(F.count_distinct("visit_id").alias("visits"),
              F.count_distinct("patient_id").alias("patients"),
              F.count_distinct(F.when(done, F.col("visit_id"))).alias("completed_visits")))
    names = db["provider"].select("provider_id", full_name().alias("provider_name"))
    out = g.join(names, "provider_id", "left")
    return cast_to(out, "provider_id bigint, visit_month string, provider_name string, visits bigint, "
                        "patients bigint, completed_visits bigint")


def visit_status_rates(db: Db) -> DataFrame:
    """No-show and cancellation rates per department and visit month.

    Visits are first reduced to one row per (department, month, visit) carrying whether any of
    its rows is a no-show or a cancellation, then counted; the conditional distinct counts
    never multiply the input rows.
    """
    status = norm_text("visit_status")
    per_visit = (db["clinical_visit"]
                 .groupBy("department_id", month_label("visit_start").alias("visit_month"), "visit_id")
                 .agg(F.max((status == "NO_SHOW").cast("int")).alias("_ns"),
                      F.max((status == "CANCELLED").cast("int")).alias("_cx")))
    g = (per_visit.groupBy("department_id", "visit_month")
         .agg(F.count("visit_id").alias("visits"),
              F.sum(F.when(F.col("visit_id").isNotNull(), F.coalesce("_ns", F.lit(0)))).alias("_ns"),
              F.sum(F.when(F.col("visit_id").isNotNull(), F.coalesce("_cx", F.lit(0)))).alias("_cx")))
    out = g.select("department_id", "visit_month", "visits",
                   F.try_divide(F.col("_ns").cast("double"), F.col("visits")).alias("no_show_rate"),
                   F.try_divide(F.col("_cx").cast("double"), F.col("visits")).alias("cancel_rate"))
    return cast_to(out, "department_id bigint, visit_month string, visits bigint, "
                        "no_show_rate double, cancel_rate double")


def schedule_punctuality(db: Db, late_minutes: float = 15) -> DataFrame:
    """Start delay against schedule per department: mean delay and share started late."""
    # Repeated rows are told by a digest, so that long notes stay out of the shuffle.
    v = (db["clinical_visit"].where(F.col("scheduled_start").isNotNull())
         .select("department_id", "scheduled_start", "visit_start", F.unhex(F.sha2(F.to_json(F.struct("*")), 256)).alias("_row"))
         .distinct())
    delay = minutes_between("scheduled_start", "visit_start")
    out = (v.withColumn("_delay", delay).groupBy("department_id")
           .agg(F.count(F.lit(1)).alias("scheduled_visits"),
                F.avg("_delay").alias("mean_delay_minutes"),
                (F.count_if(F.col("_delay") > late_minutes) / F.count(F.lit(1))).alias("late_share")))
    return cast_to(out, "department_id bigint, scheduled_visits bigint, mean_delay_minutes double, "
                        "late_share double")


def _readings(db: Db) -> DataFrame:
    v = db["clinical_visit"].select("visit_id", "patient_id", "visit_start")
    vt = db["visit_vitals"].select("visit_id", "systolic_bp", "diastolic_bp")
    return v.join(vt, "visit_id")


def bp_visit_deltas(db: Db) -> DataFrame:
    """Change of each blood-pressure reading from the patient's previous reading.

    The previous reading is found per patient and day, then stitched across days, so a
    patient with a very long history is not one task (:mod:`pulsebook.operators.sequences`).
    """
    r = _readings(db).select("patient_id", "visit_id", "visit_start", "systolic_bp",
                             "diastolic_bp").distinct()
    order = ["visit_start", "visit_id", "systolic_bp", "diastolic_bp"]
    prev = previous_row(r, ["patient_id"], order, F.to_date("visit_start"), ["systolic_bp", "diastolic_bp"])
    out = (prev.withColumn("delta_systolic", F.col("systolic_bp").cast("int") - F.col("prev_systolic_bp").cast("int"))
           .withColumn("delta_diastolic", F.col("diastolic_bp").cast("int") - F.col("prev_diastolic_bp").cast("int")))
    return cast_to(out, "patient_id bigint, visit_id bigint, visit_start timestamp_ntz, "
                        "systolic_bp smallint, diastolic_bp smallint, delta_systolic int, "
                        "delta_diastolic int")


def patient_bp_slope(db: Db) -> DataFrame:
    """Least-squares trend of each patient's systolic pressure, in mmHg per year.

    Uses Spark's streaming covariance aggregates (``regr_slope``), which merge partial
    results across partitions and stay stable for timestamps far from zero.
    """
    pts = (_readings(db).where(F.col("systolic_bp").isNotNull())
           .select("patient_id", "visit_id", "visit_start", "systolic_bp").distinct()
           .withColumn("x", days_between(ntz_literal(dt.datetime(1970, 1, 1)),
                                         F.col("visit_start")))
           .withColumn("y", F.col("systolic_bp").cast("double")))
    g = (pts.groupBy("patient_id")
         .agg(F.count(F.lit(1)).alias("readings"),
              (F.regr_slope("y", "x") * F.lit(365.25)).alias("slope_per_year"),
              F.avg("y").alias("mean_systolic"),
              F.min("x").alias("_lo"), F.max("x").alias("_hi"))
         .where((F.col("readings") >= 2) & (F.col("_lo") < F.col("_hi"))))
    return cast_to(g, "patient_id bigint, readings bigint, slope_per_year double, mean_systolic double")


# -------------------------------------------------------------------- diagnoses


def diagnosis_prevalence_monthly(db: Db) -> DataFrame:
    """Distinct patients and visits with each diagnosis per visit month."""
    pairs = (db["visit_diagnosis"].select("visit_id", "diagnosis_id")
             .join(db["clinical_visit"].select("visit_id", "patient_id", "visit_start"), "visit_id"))
    g = (pairs.groupBy("diagnosis_id", month_label("visit_start").alias("visit_month"))
         .agg(F.count_distinct("patient_id").alias("patients"),
              F.count_distinct("visit_id").alias("visits")))
    codes = db["diagnosis"].select("diagnosis_id", "icd10_code")
    out = g.join(codes, "diagnosis_id", "left")
    return cast_to(out, "diagnosis_id bigint, visit_month string, icd10_code string, patients bigint, "
                        "visits bigint")


def diagnosis_pairs(db: Db) -> DataFrame:
    """How many visits record each pair of different diagnoses.

    Diagnoses are first reduced to distinct (visit, diagnosis), then joined to themselves on
    the visit, so a visit contributes one row per pair of its own diagnoses (a handful per
    visit by the schema) and repeated rows add nothing.
    """
    vd = db["visit_diagnosis"].select("visit_id", "diagnosis_id").distinct()
    a = vd.select("visit_id", F.col("diagnosis_id").alias("diagnosis_a"))
    b = vd.select("visit_id", F.col("diagnosis_id").alias("diagnosis_b"))
    out = (a.join(b, "visit_id").where(F.col("diagnosis_a") < F.col("diagnosis_b"))
           .groupBy("diagnosis_a", "diagnosis_b").agg(F.count(F.lit(1)).alias("visits")))
    return cast_to(out, "diagnosis_a bigint, diagnosis_b bigint, visits bigint")


# ---------------------------------------------------------------- patient paths


def return_visits_within_days(db: Db, days: float = 30) -> DataFrame:
    """Visits followed by another visit of the same patient within ``days``.

    Visits are first reduced to one row per (patient, start) holding the smallest visit id;
    the next start is found over those rows (per patient and day, stitched across days), and
    visits are joined back.
    """
    v = db["clinical_visit"].select("visit_id", "patient_id", "visit_start").distinct()
    starts = v.groupBy("patient_id", "visit_start").agg(F.min("visit_id").alias("_first_id"))
    nxt = (next_row(starts, ["patient_id"], ["visit_start"], F.to_date("visit_start"),
                    ["visit_start", "_first_id"], prefix="_next")
           .select("patient_id", "visit_start", F.col("_nextvisit_start").alias("_next_start"),
                   F.col("_next_first_id").alias("next_visit_id")))
    gap = days_between("visit_start", "_next_start")
    out = (v.join(nxt, ["patient_id", "visit_start"])
           .withColumn("days_to_return", gap)
           .where(F.col("_next_start").isNotNull() & (F.col("days_to_return") <= days)))
    return cast_to(out, "visit_id bigint, patient_id bigint, visit_start timestamp_ntz, "
                        "next_visit_id bigint, days_to_return double")


def care_episodes(db: Db, gap_days: float = 90) -> DataFrame:
    """Episodes of care: a patient's visits split wherever the gap from the previous visit's
    start exceeds ``gap_days``; equal starts never split.

    With a gap of a day or more, only the first visit of a calendar day can open an episode,
    so visits are first reduced to one row per (patient, day) holding the day's first and last
    start; the episode numbering is a running count over those day rows, and visits take the
    number of their day. No window ever sees a patient's individual visits. Shorter gaps use
    the general bucketed sequence operations.
    """
    v = db["clinical_visit"].select("patient_id", "visit_id", "visit_start").distinct()
    day = F.to_date("visit_start")
    if gap_days >= 1:
        days = (v.groupBy("patient_id", day.alias("_day"))
                .agg(F.min("visit_start").alias("_first"), F.max("visit_start").alias("_last")))
        w = Window.partitionBy("patient_id").orderBy(F.col("_day").asc_nulls_first())
        prev_last = F.lag("_last").over(w)
        opens = F.when(prev_last.isNull() | (days_between(prev_last, F.col("_first")) > gap_days), 1).otherwise(0)
        numbered = (days.withColumn("_new", opens)
                    .withColumn("episode_no", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding,
                                                                               Window.currentRow)))
                    .select(F.col("patient_id").alias("_p"), F.col("_day").alias("_d"), "episode_no"))
        dated = v.withColumn("_day", day)
        rows = (dated.join(numbered, dated["patient_id"].eqNullSafe(numbered["_p"])
                           & dated["_day"].eqNullSafe(numbered["_d"]))
                .select("patient_id", "visit_id", "visit_start", "episode_no"))
    else:
        order = ["visit_start", "visit_id"]
        prev = F.col("_prev_visit_start")
        flagged = previous_row(v, ["patient_id"], order, day, ["visit_start"], prefix="_prev_").withColumn(
            "_new", F.when(prev.isNull() | (days_between(prev, F.col("visit_start")) > gap_days), 1).otherwise(0))
        rows = running_sum(flagged, ["patient_id"], order, day, "_new", "episode_no")
    out = (rows.groupBy("patient_id", "episode_no")
           .agg(F.min("visit_start").alias("first_start"), F.max("visit_start").alias("last_start"),
                F.count_distinct("visit_id").alias("visits")))
    return cast_to(out, "patient_id bigint, episode_no int, first_start timestamp_ntz, "
                        "last_start timestamp_ntz, visits bigint")


def _month_number(c: str) -> Column:
    return F.year(c) * 12 + F.month(c)


def patient_cohort_retention(db: Db) -> DataFrame:
    """Patients of each first-visit-month cohort with a visit n calendar months later."""
    v = db["clinical_visit"].select("patient_id", "visit_start")
    first = v.groupBy("patient_id").agg(F.min("visit_start").alias("_first"))
    rows = v.join(first, "patient_id").select(
        "patient_id", month_label("_first").alias("cohort_month"),
        (_month_number("visit_start") - _month_number("_first")).alias("months_since"))
    out = rows.groupBy("cohort_month", "months_since").agg(
        F.count_distinct("patient_id").alias("patients"))
    return cast_to(out, "cohort_month string, months_since int, patients bigint")


def department_daily_census(db: Db) -> DataFrame:
    """Visits per department and day, with the total over that day and the six before."""
    daily = (db["clinical_visit"]
             .groupBy("department_id", F.to_date("visit_start").alias("visit_date"))
             .agg(F.count_distinct("visit_id").alias("visits")))
    day_no = F.datediff(F.col("visit_date"), F.lit(dt.date(1970, 1, 1)))
    w = Window.partitionBy("department_id").orderBy(day_no).rangeBetween(-6, 0)
    out = daily.withColumn("rolling_7d_visits", F.sum("visits").over(w))
    return cast_to(out, "department_id bigint, visit_date date, visits bigint, rolling_7d_visits bigint")


# ------------------------------------------------------------ line-level billing audit


def billed_unperformed_procedures(db: Db) -> DataFrame:
    """Invoice lines that bill a procedure no procedure row of the invoice's visit records.

    Lines are tied to visits through their invoice (each distinct invoice/visit pair), then
    anti-joined to the performed (visit, procedure) pairs; lines without a procedure or whose
    invoice is unknown are not checked.
    """
    inv = db["invoice"].select("invoice_id", "visit_id").distinct()
    lines = (db["invoice_line"].where(F.col("procedure_id").isNotNull())
             .select("invoice_line_id", "invoice_id", "procedure_id", "quantity", "unit_price")
             .join(inv, "invoice_id"))
    performed = db["visit_procedure"].select("visit_id", "procedure_id").distinct()
    out = lines.join(performed, ["visit_id", "procedure_id"], "left_anti").distinct()
    return cast_to(out, "invoice_line_id bigint, invoice_id bigint, visit_id bigint, procedure_id bigint, "
                        "quantity int, unit_price decimal(10,2)")


def unbilled_procedures(db: Db) -> DataFrame:
    """Procedures performed on invoiced visits that no line of the visit's invoices bills:
    line-level revenue leakage. One row per distinct performed (visit, procedure, time)."""
    inv = db["invoice"].select("invoice_id", "visit_id").distinct()
    billed = (db["invoice_line"].where(F.col("procedure_id").isNotNull())
              .select("invoice_id", "procedure_id").join(inv, "invoice_id")
              .select("visit_id", "procedure_id").distinct())
    invoiced = inv.select("visit_id").distinct()
    performed = (db["visit_procedure"].select("visit_id", "procedure_id", "performed_at", "quantity", "unit_price")
                 .join(invoiced, "visit_id", "left_semi"))
    out = performed.join(billed, ["visit_id", "procedure_id"], "left_anti").distinct()
    return cast_to(out, "visit_id bigint, procedure_id bigint, performed_at timestamp_ntz, quantity int, "
                        "unit_price decimal(10,2)")
