"""The clinic's core reports: billing, blood pressure, risk, utilisation, pricing, diagnoses,
top bills, outstanding balances, ages and the date-bounded revenue routine.

Every report takes ``db``, a mapping from table name to ``DataFrame`` (see
:class:`pulsebook.sources.tables.ClinicTables`), plus its parameters with the clinic's usual
defaults, and returns a lazily planned ``DataFrame``. Nothing is collected: Catalyst plans
each report as one query with partial aggregation, and adaptive execution picks broadcast or
sort-merge joins from measured sizes, so the fixed lookup tables (departments, providers,
diagnoses, the price list) are broadcast while visits, invoices and procedures shuffle on
their keys.

Money is summed exactly as decimals. No report filters on visit or invoice status: cancelled
visits and void invoices count, and repeated rows count again, exactly as the rows are given.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsebook.functions import age_in_years, cast_to, full_name, month_label, ntz_literal, strict_iso_date

Db = Mapping[str, DataFrame]

HIGH_OUTSTANDING = "HIGH_OUTSTANDING"
MEDIUM_OUTSTANDING = "MEDIUM_OUTSTANDING"
LOW_OR_NONE = "LOW_OR_NONE"
HIGH_UTILIZATION = "HIGH_UTILIZATION"
MEDIUM_UTILIZATION = "MEDIUM_UTILIZATION"
LOW_UTILIZATION = "LOW_UTILIZATION"
NOT_RECORDED = "Not recorded"


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def exact_mean(total: Column, n: Column) -> Column:
    """``total / n`` for a decimal(20,2) sum, carried at 20 decimals so a later round is exact."""
    return total.cast("decimal(20,2)") / n.cast("decimal(20,0)")


def half_up_ratio(num: str, den: str, scale: int) -> Column:
    """``num / den`` for integer columns (``den`` > 0), rounded half away from zero to
    ``scale`` digits, as an integer count of 10**-scale units. Pure long arithmetic with
    integral division, so there is no double rounding."""
    q = f"(abs({num}) * {10 ** scale})"
    return F.expr(f"cast(signum({num}) as bigint) * (({q} * 2 + {den}) div ({den} * 2))")


# --------------------------------------------------------------------------- billing


def _billing_rows(db: Db, visits: DataFrame | None = None) -> DataFrame:
    """Invoice rows joined to their visit and department; unmatched rows drop."""
    inv = db["invoice"].select("invoice_id", "visit_id", "total_amount", "paid_amount")
    v = (visits if visits is not None else db["clinical_visit"]).select(
        "visit_id", "department_id", "visit_start")
    d = db["department"].select("department_id", F.col("name").alias("department_name"))
    return inv.join(v, "visit_id").join(d, "department_id")


def _monthly_billing(rows: DataFrame) -> DataFrame:
    out = (rows.groupBy("department_name", month_label("visit_start").alias("billing_month"))
           .agg(F.count_distinct("invoice_id").alias("total_invoices"),
                F.sum("total_amount").alias("total_billed_amount"),
                F.sum("paid_amount").alias("total_paid_amount")))
    return cast_to(out.orderBy("billing_month", "department_name"),
                   "department_name string, billing_month string, total_invoices bigint, "
                   "total_billed_amount decimal(20,2), total_paid_amount decimal(20,2)")


def department_monthly_billing(db: Db) -> DataFrame:
    """Invoices, billed and paid amounts per department name and visit month (yyyy-MM).

    Grouped on ``department.name`` as stored, so departments sharing a name merge; the month
    is that of the visit, not of the invoice.
    """
    return _monthly_billing(_billing_rows(db))


def monthly_department_revenue(db: Db, start_date="2025-06-01", end_date="2026-02-28") -> DataFrame:
    """Monthly department billing over visits from ``start_date`` to ``end_date``, both days
    included: the bound is ``start <= visit_start < end + 1 day`` so the last day counts whole.
    The range filter is pushed into the visit scan."""
    lo = _as_date(start_date)
    hi = _as_date(end_date) + dt.timedelta(days=1)
    lo_ts, hi_ts = ntz_literal(lo), ntz_literal(hi)
    v = db["clinical_visit"].where((F.col("visit_start") >= lo_ts) & (F.col("visit_start") < hi_ts))
    return _monthly_billing(_billing_rows(db, v))


def patient_bp_trend(db: Db) -> DataFrame:
    """Each patient's blood-pressure readings in visit-time order.

    Visits without a vitals row drop out; a vitals row of NULL pressures stays.
    """
    p = db["patient"].select("patient_id", full_name().alias("patient_name"))
    v = db["clinical_visit"].select("visit_id", "patient_id", F.col("visit_start").alias("visit_date"))
    vt = db["visit_vitals"].select("visit_id", "systolic_bp", "diastolic_bp")
    out = vt.join(v, "visit_id").join(p, "patient_id")
    return cast_to(out.orderBy("patient_id", "visit_date"),
                   "patient_id bigint, patient_name string, visit_id bigint, "
                   "visit_date timestamp_ntz, systolic_bp smallint, diastolic_bp smallint")


def department_revenue_risk(db: Db, min_visits: int = 2, medium: int = 1, high: int = 200) -> DataFrame:
    """Visits, invoices and money per department name with an outstanding-risk band.

    Departments join their visits (inner) and each visit its invoices (left), so a
    department with visits but no invoice has NULL sums and falls in ``LOW_OR_NONE``.
    """
    d = db["department"].select("department_id", F.col("name").alias("department_name"))
    v = db["clinical_visit"].select("visit_id", "department_id")
    inv = db["invoice"].select("invoice_id", "visit_id", "total_amount", "paid_amount")
    rows = d.join(v, "department_id").join(inv, "visit_id", "left")
    agg = (rows.groupBy("department_name")
           .agg(F.count_distinct("visit_id").alias("total_visits"),
                F.count_distinct("invoice_id").alias("total_invoices"),
                F.sum("total_amount").alias("total_billed"),
                F.sum("paid_amount").alias("total_paid"),
                F.sum(F.col("total_amount") - F.col("paid_amount")).alias("total_outstanding"))
           .where(F.col("total_visits") >= min_visits))
    o = F.col("total_outstanding")
    risk = (F.when(o > high, HIGH_OUTSTANDING)
            .when(o.between(medium, high), MEDIUM_OUTSTANDING)
            .otherwise(LOW_OR_NONE))
    out = agg.withColumn("outstanding_risk", risk).orderBy(
        F.desc_nulls_last("total_outstanding"), F.desc_nulls_last("total_billed"))
    return cast_to(out, "department_name string, total_visits bigint, total_invoices bigint, "
                        "total_billed decimal(20,2), total_paid decimal(20,2), "
                        "total_outstanding decimal(21,2), outstanding_risk string")


# ------------------------------------------------------------------------ patients


def patient_utilization(db: Db, high_visits: int = 3, high_procedures: int = 3,
                        medium_visits: int = 2) -> DataFrame:
    """Segment patients by clinical intensity, with their mean systolic pressure.

    The result equals the row-level join patient ⟕ visit ⟕ procedure ⟕ vitals, in which a
    reading weighs once per procedure row of its visit (once if it had none), but it is
    computed without materialising that fan-out: procedures and vitals are first reduced to
    one row per visit, each visit row then carries its fan-out weights, and the patient
    aggregate multiplies them back in. The mean is rounded half up to 4 decimals and then to
    a whole number, in exact integer arithmetic, and printed as text.
    """
    vp = (db["visit_procedure"].groupBy("visit_id")
          .agg(F.count(F.lit(1)).alias("proc_rows"), F.count("procedure_id").alias("proc_events")))
    vt = (db["visit_vitals"].groupBy("visit_id")
          .agg(F.count(F.lit(1)).alias("vital_rows"),
               F.sum(F.col("systolic_bp").cast("long")).alias("sys_sum"),
               F.count("systolic_bp").alias("sys_n")))
    v = db["clinical_visit"].select("visit_id", "patient_id")
    per_visit = v.join(vp, "visit_id", "left").join(vt, "visit_id", "left")
    proc_fan = F.greatest(F.coalesce("proc_rows", F.lit(0)), F.lit(1))
    vital_fan = F.greatest(F.coalesce("vital_rows", F.lit(0)), F.lit(1))
    per_patient = (per_visit.groupBy("patient_id")
                   .agg(F.count_distinct("visit_id").alias("visit_count"),
                        F.sum(F.coalesce("proc_events", F.lit(0)) * vital_fan).alias("proc_events"),
                        F.sum(F.coalesce("sys_sum", F.lit(0)) * proc_fan).alias("sys_sum"),
                        F.sum(F.coalesce("sys_n", F.lit(0)) * proc_fan).alias("sys_n")))
    p = (db["patient"].groupBy("patient_id", "mrn", full_name().alias("patient_name"))
         .agg(F.count(F.lit(1)).alias("copies")))
    j = p.join(per_patient, "patient_id", "left")
    visits = F.coalesce("visit_count", F.lit(0))
    procs = F.coalesce(F.col("proc_events") * F.col("copies"), F.lit(0))
    r4 = half_up_ratio("sys_sum", "sys_n", 4).alias("r4")
    whole = F.expr("cast(signum(r4) as bigint) * ((abs(r4) + 5000) div 10000)")
    avg_txt = F.when(F.col("sys_n") > 0, whole.cast("string")).otherwise(F.lit(NOT_RECORDED))
    seg = (F.when((F.col("visit_count") >= high_visits) | (F.col("procedure_events") >= high_procedures),
                  HIGH_UTILIZATION)
           .when(F.col("visit_count") == medium_visits, MEDIUM_UTILIZATION)
           .otherwise(LOW_UTILIZATION))
    j = j.withColumn("r4", F.when(F.col("sys_n") > 0, r4))
    out = (j.select("patient_id", "mrn", "patient_name", visits.alias("visit_count"),
                    procs.alias("procedure_events"), avg_txt.alias("avg_sys_bp"))
           .withColumn("utilization_segment", seg)
           .orderBy(F.desc("visit_count"), F.desc("procedure_events")))
    return cast_to(out, "patient_id bigint, mrn string, patient_name string, visit_count bigint, "
                        "procedure_events bigint, avg_sys_bp string, utilization_segment string")


def patient_ages(db: Db, as_of="2026-01-01") -> DataFrame:
    """Every patient row's mrn and age in completed years on ``as_of``, oldest first.

    Birth dates are ``yyyy-MM-dd`` text; text naming no real date gives a NULL age.
    """
    as_of_d = F.lit(_as_date(as_of))
    out = db["patient"].select(
        "patient_id", "mrn", age_in_years(strict_iso_date("date_of_birth"), as_of_d).alias("age_years"))
    return cast_to(out.orderBy(F.desc_nulls_last("age_years")),
                   "patient_id bigint, mrn string, age_years int")


def patient_age_lookup(db: Db, patient_id: int, as_of="2026-01-01") -> DataFrame:
    """Age of one patient on ``as_of``: one row, NULL when the id is unknown, gives no age,
    or its rows disagree."""
    as_of_d = F.lit(_as_date(as_of))
    ages = (db["patient"].where(F.col("patient_id") == F.lit(patient_id))
            .select(age_in_years(strict_iso_date("date_of_birth"), as_of_d).alias("age")))
    out = ages.agg(F.when(F.min("age") == F.max("age"), F.min("age")).alias("patient_age"))
    return cast_to(out, "patient_age int")


# ---------------------------------------------------------------------- procedures


def above_average_procedures(db: Db) -> DataFrame:
    """Procedures whose mean charged price exceeds the mean of all charges.

    The cut-off is one global aggregate over every procedure row (a scalar subquery Spark
    evaluates once). Means are exact and rounded half up to 6 decimals before comparing.
    """
    vp = db["visit_procedure"]
    cutoff = vp.agg(F.round(exact_mean(F.sum("unit_price"), F.count("unit_price")), 6).alias("c"))
    pm = db["procedure_master"].select("procedure_id", "proc_code", F.col("name").alias("procedure_name"),
                                       "base_price")
    g = (pm.join(vp.select("procedure_id", "unit_price"), "procedure_id")
         .groupBy("proc_code", "procedure_name", "base_price")
         .agg(exact_mean(F.sum("unit_price"), F.count("unit_price")).alias("mean")))
    g = g.withColumn("mean6", F.round("mean", 6)).where(F.col("mean6") > cutoff.scalar())
    pos = (F.when(F.col("mean6") > F.col("base_price"), "ABOVE_BASE")
           .when(F.col("mean6") < F.col("base_price"), "BELOW_BASE").otherwise("AT_BASE"))
    out = g.select("proc_code", "procedure_name", F.round("mean", 2).alias("avg_charged_price"),
                   "base_price", pos.alias("pricing_position")).orderBy(F.desc("avg_charged_price"))
    return cast_to(out, "proc_code string, procedure_name string, avg_charged_price decimal(14,2), "
                        "base_price decimal(10,2), pricing_position string")


# ----------------------------------------------------------------------- diagnoses


def latest_diagnosis(db: Db) -> DataFrame:
    """Every diagnosis recorded on each patient's latest visit, all visits tied for latest.

    The latest start is found per patient over all visits first (a partial aggregate), and
    visits are joined back on (patient, start) before any diagnosis is attached, so a patient
    whose latest visit has no diagnosis has no row.
    """
    v = db["clinical_visit"].select("visit_id", "patient_id", "visit_start")
    latest = v.groupBy("patient_id").agg(F.max("visit_start").alias("visit_start"))
    lv = v.join(latest, ["patient_id", "visit_start"])
    vd = db["visit_diagnosis"].select("visit_id", "diagnosis_id")
    d = db["diagnosis"].select("diagnosis_id", "icd10_code", F.col("name").alias("diagnosis_name"))
    p = db["patient"].select("patient_id", "mrn", full_name().alias("patient_name"))
    out = (lv.join(vd, "visit_id").join(d, "diagnosis_id").join(p, "patient_id")
           .select("patient_id", "mrn", "patient_name", "icd10_code", "diagnosis_name",
                   F.col("visit_start").alias("diagnosis_date"))
           .orderBy("patient_id"))
    return cast_to(out, "patient_id bigint, mrn string, patient_name string, icd10_code string, "
                        "diagnosis_name string, diagnosis_date timestamp_ntz")


# --------------------------------------------------------------------- top bills


def top_billed_visits(db: Db, k: int = 3) -> DataFrame:
    """The ``k`` highest invoice totals of each visit month, ties sharing a rank.

    ``rank() <= k`` plans as a window group limit on both sides of the month shuffle, so
    each month's candidates are cut to the top ranks before they are exchanged.
    """
    inv = db["invoice"].select("visit_id", "total_amount")
    v = db["clinical_visit"].select("visit_id", "patient_id", "department_id", "visit_start")
    p = db["patient"].select("patient_id", full_name().alias("patient_name"))
    d = db["department"].select("department_id", F.col("name").alias("department_name"))
    rows = (inv.join(v, "visit_id").join(p, "patient_id").join(d, "department_id")
            .withColumn("visit_month", month_label("visit_start")))
    w = Window.partitionBy("visit_month").orderBy(F.desc("total_amount"))
    out = (rows.withColumn("bill_rank_in_month", F.rank().over(w))
           .where(F.col("bill_rank_in_month") <= k)
           .orderBy("visit_month", "bill_rank_in_month"))
    return cast_to(out, "visit_month string, visit_id bigint, patient_name string, "
                        "department_name string, total_amount decimal(10,2), bill_rank_in_month int")


# ----------------------------------------------------------------- outstanding


def _patients(db: Db) -> DataFrame:
    return db["patient"].select("patient_id", "mrn", full_name().alias("patient_name")).distinct()


def patient_outstanding(db: Db, threshold=100) -> DataFrame:
    """Patients owing more than ``threshold``, with their visit count.

    Balances are aggregated per patient before joining, so the patient side is joined to two
    one-row-per-patient aggregates instead of to every visit and invoice row. A patient with
    no invoice owes 0.
    """
    v = db["clinical_visit"].select("visit_id", "patient_id")
    inv = db["invoice"].select("visit_id", (F.col("total_amount") - F.col("paid_amount")).alias("due"))
    owed = inv.join(v, "visit_id").groupBy("patient_id").agg(F.sum("due").alias("owed"))
    visits = v.groupBy("patient_id").agg(F.count_distinct("visit_id").alias("visit_count"))
    out = (_patients(db).join(visits, "patient_id", "left").join(owed, "patient_id", "left")
           .select("patient_id", "mrn", "patient_name",
                   F.coalesce("owed", F.lit(0).cast("decimal(21,2)")).alias("total_outstanding"),
                   F.coalesce("visit_count", F.lit(0)).alias("visit_count"))
           .where(F.col("total_outstanding") > threshold)
           .orderBy(F.desc("total_outstanding")))
    return cast_to(out, "patient_id bigint, mrn string, patient_name string, "
                        "total_outstanding decimal(21,2), visit_count bigint")


def patient_outstanding_correlated(db: Db, threshold=100) -> DataFrame:
    """The same balances as :func:`patient_outstanding`, written as a per-patient correlated
    scalar subquery over a patient ⟕ visit ⟕ diagnosis join.

    Catalyst decorrelates the subquery into an aggregate and a left join; it is placed in a
    projection above the grouping because Spark does not accept it inside a grouped select.
    A patient with no invoice has a NULL balance and is filtered out.
    """
    p = db["patient"].alias("p")
    v = db["clinical_visit"].alias("v")
    vd = db["visit_diagnosis"].alias("vd")
    d = db["diagnosis"].alias("d")
    grouped = (p.join(v, F.col("v.patient_id") == F.col("p.patient_id"), "left")
               .join(vd, F.col("vd.visit_id") == F.col("v.visit_id"), "left")
               .join(d, F.col("d.diagnosis_id") == F.col("vd.diagnosis_id"), "left")
               .groupBy(F.col("p.patient_id").alias("patient_id"), F.col("p.mrn").alias("mrn"),
                        full_name("p.first_name", "p.last_name").alias("patient_name"))
               .agg(F.count_distinct(F.col("v.visit_id")).alias("visit_count"))).alias("g")
    i2 = db["invoice"].alias("i")
    v2 = db["clinical_visit"].alias("v2")
    balance = (i2.join(v2, F.col("v2.visit_id") == F.col("i.visit_id"))
               .where(F.col("v2.patient_id") == F.col("g.patient_id").outer())
               .select(F.sum(F.col("i.total_amount") - F.col("i.paid_amount"))))
    out = (grouped.select("patient_id", "mrn", "patient_name",
                          balance.scalar().alias("total_outstanding"), "visit_count")
           .where(F.col("total_outstanding") > threshold)
           .orderBy(F.desc("total_outstanding")))
    return cast_to(out, "patient_id bigint, mrn string, patient_name string, "
                        "total_outstanding decimal(21,2), visit_count bigint")
