"""Small clinic queries, one per relational building block the reports are made of.

Each reads whole clinic tables and answers one plain question with one construct —
a projection with aliases, a kind of filter, a ``CASE`` form, a kind of join or subquery, an
aggregate, a ``HAVING``, a rank, a sort, a top-k or a scalar function — so every construct
can be run, inspected (``explain``) and tested on its own. All are DataFrame plans with no
Python in them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsebook.functions import cast_to, full_name, month_label, norm_text
from pulsebook.operators.sequences import rank_descending
from pulsebook.plans.reports import exact_mean
from pulsebook.schema import PROVIDER_ROLES

Db = Mapping[str, DataFrame]


def _balance() -> F.Column:
    return F.col("total_amount") - F.col("paid_amount")


# ------------------------------------------------------------ projections, filters


def project_alias(db: Db) -> DataFrame:
    """Every invoice column, plus its outstanding balance under a new name."""
    return db["invoice"].select("*", _balance().alias("balance"))


def filter_compare(db: Db) -> DataFrame:
    """Invoices needing follow-up: large and unpaid, or very large and not fully paid, or open."""
    c = F.col
    cond = (((c("total_amount") > 100) & (c("paid_amount") <= 0))
            | ((c("total_amount") >= 1000) & (c("paid_amount") < c("total_amount")))
            | (norm_text("invoice_status") == "OPEN"))
    return db["invoice"].where(cond)


def filter_in(db: Db) -> DataFrame:
    """Providers whose role is spelled exactly as one of the declared roles."""
    return db["provider"].where(F.col("role").isin(*PROVIDER_ROLES))


def filter_between(db: Db) -> DataFrame:
    """Vital-sign readings with systolic pressure and heart rate inside their plausible ranges
    (bounds included)."""
    return db["visit_vitals"].where(F.col("systolic_bp").between(60, 260)
                                    & F.col("heart_rate_bpm").between(20, 250))


def filter_like(db: Db) -> DataFrame:
    """Departments whose code carries the clinic prefix, case ignored."""
    return db["department"].where(F.col("dept_code").ilike("BHC-%"))


def filter_null(db: Db) -> DataFrame:
    """Visits that have started but have no recorded end."""
    return db["clinical_visit"].where(F.col("visit_end").isNull() & F.col("visit_start").isNotNull())


def case_bands(db: Db) -> DataFrame:
    """Each invoice's balance and its risk band: above 200 high, 1 to 200 medium, else low."""
    b = _balance()
    band = (F.when(b > 200, "HIGH_OUTSTANDING").when(b.between(1, 200), "MEDIUM_OUTSTANDING")
            .otherwise("LOW_OR_NONE"))
    return db["invoice"].select("invoice_id", b.alias("balance"), band.alias("outstanding_band"))


def case_text_or_number(db: Db) -> DataFrame:
    """Each vitals row's systolic pressure as text, or 'Not recorded'."""
    sys_txt = F.when(F.col("systolic_bp").isNull(), F.lit("Not recorded")).otherwise(
        F.col("systolic_bp").cast("string"))
    return db["visit_vitals"].select("visit_id", sys_txt.alias("systolic_text"))


def derived_table(db: Db) -> DataFrame:
    """Outstanding money per visit month, summed over a derived table of invoice balances."""
    balances = (db["invoice"].join(db["clinical_visit"].select("visit_id", "visit_start"), "visit_id")
                .select(month_label("visit_start").alias("visit_month"), _balance().alias("due"))
                .alias("balances"))
    out = balances.where(F.col("due") > 0).groupBy("visit_month").agg(F.sum("due").alias("outstanding"))
    return cast_to(out, "visit_month string, outstanding decimal(21,2)")


# -------------------------------------------------------------- joins, subqueries


def join_inner(db: Db) -> DataFrame:
    """Invoices with the patient and department of their visit; unmatched rows drop."""
    v = db["clinical_visit"].select("visit_id", "patient_id", "department_id")
    return db["invoice"].select("invoice_id", "visit_id", "total_amount").join(v, "visit_id")


def join_multiway(db: Db) -> DataFrame:
    """Patient, visit and diagnosis code through the visit-diagnosis bridge."""
    return (db["patient"].select("patient_id", "mrn")
            .join(db["clinical_visit"].select("visit_id", "patient_id"), "patient_id")
            .join(db["visit_diagnosis"].select("visit_id", "diagnosis_id"), "visit_id")
            .join(db["diagnosis"].select("diagnosis_id", "icd10_code"), "diagnosis_id")
            .select("patient_id", "mrn", "visit_id", "icd10_code"))


def join_left(db: Db) -> DataFrame:
    """Every visit with its invoice, unbilled visits kept with NULLs."""
    inv = db["invoice"].select("invoice_id", "visit_id", "total_amount")
    return db["clinical_visit"].select("visit_id", "patient_id").join(inv, "visit_id", "left")


def join_left_chain(db: Db) -> DataFrame:
    """Patients, their visits, each visit's procedures and readings, by three left joins: a
    visit's reading repeats once per procedure, and patients without visits keep one row."""
    out = (db["patient"].select("patient_id")
           .join(db["clinical_visit"].select("visit_id", "patient_id"), "patient_id", "left")
           .join(db["visit_procedure"].select("visit_id", "procedure_id"), "visit_id", "left")
           .join(db["visit_vitals"].select("visit_id", "systolic_bp"), "visit_id", "left"))
    return out.select("patient_id", "visit_id", "procedure_id", "systolic_bp")


def _owed(db: Db) -> DataFrame:
    v = db["clinical_visit"].select("visit_id", "patient_id")
    return (db["invoice"].select("visit_id", _balance().alias("due")).join(v, "visit_id")
            .groupBy("patient_id").agg(F.sum("due").alias("owed")))


def join_preaggregated(db: Db) -> DataFrame:
    """Every patient row with the balance aggregated per patient before the join; 0 if none."""
    out = (db["patient"].select("patient_id", "mrn").join(_owed(db), "patient_id", "left")
           .select("patient_id", "mrn", F.coalesce("owed", F.lit(0)).alias("total_outstanding")))
    return cast_to(out, "patient_id bigint, mrn string, total_outstanding decimal(21,2)")


def subquery_scalar(db: Db) -> DataFrame:
    """Patients with more visit rows than the average patient (a scalar subquery in HAVING)."""
    v = db["clinical_visit"]
    mean_visits = v.agg((F.count(F.lit(1)) / F.count_distinct("patient_id")).alias("m"))
    return (v.groupBy("patient_id").agg(F.count(F.lit(1)).alias("visit_rows"))
            .where(F.col("visit_rows") > mean_visits.scalar()))


def subquery_correlated_max(db: Db) -> DataFrame:
    """Each patient's latest visit rows, all rows tied for latest kept."""
    v = db["clinical_visit"].select("patient_id", "visit_id", "visit_start")
    latest = v.groupBy("patient_id").agg(F.max("visit_start").alias("visit_start"))
    return v.join(latest, ["patient_id", "visit_start"]).select("patient_id", "visit_id", "visit_start")


def subquery_correlated_sum(db: Db) -> DataFrame:
    """Every distinct patient id with its balance from a correlated subquery; NULL when the
    patient has no invoice."""
    p = db["patient"].select("patient_id").distinct().alias("p")
    i = db["invoice"].alias("i")
    v = db["clinical_visit"].alias("v")
    owed = (i.join(v, F.col("v.visit_id") == F.col("i.visit_id"))
            .where(F.col("v.patient_id") == F.col("p.patient_id").outer())
            .select(F.sum(F.col("i.total_amount") - F.col("i.paid_amount"))))
    out = p.select(F.col("p.patient_id").alias("patient_id"), owed.scalar().alias("total_outstanding"))
    return cast_to(out, "patient_id bigint, total_outstanding decimal(21,2)")


# ---------------------------------------------------------------------- aggregates


def group_by_columns(db: Db) -> DataFrame:
    """Invoice rows per status and payer type, as delivered."""
    return db["invoice"].groupBy("invoice_status", "payer_type").agg(F.count(F.lit(1)).alias("invoices"))


def group_by_expression(db: Db) -> DataFrame:
    """Visit rows per visit month and normalised visit type (grouping on expressions)."""
    return (db["clinical_visit"]
            .groupBy(month_label("visit_start").alias("visit_month"),
                     F.upper(F.trim("visit_type")).alias("visit_type"))
            .agg(F.count(F.lit(1)).alias("visits")))


def agg_sum(db: Db) -> DataFrame:
    """Billed and outstanding money per department id of the visit."""
    j = db["invoice"].join(db["clinical_visit"].select("visit_id", "department_id"), "visit_id")
    return j.groupBy("department_id").agg(F.sum("total_amount").alias("billed"),
                                          F.sum(_balance()).alias("outstanding"))


def agg_count(db: Db) -> DataFrame:
    """Visit rows per patient id, counted over a left join so patients without visits get 0."""
    j = db["patient"].select("patient_id").distinct().join(db["clinical_visit"].select("visit_id", "patient_id"),
                                                "patient_id", "left")
    return j.groupBy("patient_id").agg(F.count("visit_id").alias("visits"))


def agg_count_distinct(db: Db) -> DataFrame:
    """Distinct patients and distinct visits per department id."""
    return (db["clinical_visit"].groupBy("department_id")
            .agg(F.count_distinct("patient_id").alias("patients"), F.count_distinct("visit_id").alias("visits")))


def agg_avg(db: Db) -> DataFrame:
    """Exact mean charged price per procedure id, rounded half up to 6 decimals."""
    out = (db["visit_procedure"].groupBy("procedure_id")
           .agg(F.round(exact_mean(F.sum("unit_price"), F.count("unit_price")), 6).alias("mean_unit_price")))
    return cast_to(out, "procedure_id bigint, mean_unit_price decimal(14,6)")


def agg_max(db: Db) -> DataFrame:
    """Each patient's latest visit start."""
    return db["clinical_visit"].groupBy("patient_id").agg(F.max("visit_start").alias("latest_visit"))


def agg_global(db: Db) -> DataFrame:
    """One row for the whole clinic: invoice rows, billed and paid money."""
    return db["invoice"].agg(F.count(F.lit(1)).alias("invoices"), F.sum("total_amount").alias("billed"),
                             F.sum("paid_amount").alias("paid"))


def having_aggregate(db: Db) -> DataFrame:
    """Department ids with at least two distinct visits."""
    return (db["clinical_visit"].groupBy("department_id").agg(F.count_distinct("visit_id").alias("visits"))
            .where(F.col("visits") >= 2))


def having_alias(db: Db) -> DataFrame:
    """Patients whose aggregated balance, named total_outstanding, exceeds 100."""
    out = _owed(db).withColumnRenamed("owed", "total_outstanding").where(F.col("total_outstanding") > 100)
    return cast_to(out, "patient_id bigint, total_outstanding decimal(21,2)")


# ------------------------------------------------------------- ranks and ordering


def _invoice_months(db: Db) -> DataFrame:
    v = db["clinical_visit"].select("visit_id", "visit_start")
    return (db["invoice"].select("invoice_id", "visit_id", "total_amount").join(v, "visit_id")
            .withColumn("visit_month", month_label("visit_start")))


def window_rank(db: Db) -> DataFrame:
    """Every invoice ranked by total within its visit month; ties share a rank and leave gaps.

    Equal to ``rank() OVER (PARTITION BY month ORDER BY total DESC)``, but computed from
    per-(month, total) counts so a month is never sorted in one task.
    """
    rows = _invoice_months(db).select("visit_month", "invoice_id", "total_amount")
    return rank_descending(rows, ["visit_month"], "total_amount", bucket_width=100, out_col="bill_rank")


def sort_multi_key(db: Db) -> DataFrame:
    """Visits by department ascending, then newest first (NULLs last when descending)."""
    return (db["clinical_visit"].select("department_id", "visit_id", "visit_start")
            .orderBy(F.asc_nulls_first("department_id"), F.desc_nulls_last("visit_start")))


def top_k_per_group(db: Db, k: int = 3) -> DataFrame:
    """The k most performed procedures of each department, ties kept (rank at most k)."""
    counts = (db["visit_procedure"].select("visit_id", "procedure_id")
              .join(db["clinical_visit"].select("visit_id", "department_id").distinct(), "visit_id")
              .groupBy("department_id", "procedure_id").agg(F.count(F.lit(1)).alias("performed")))
    w = Window.partitionBy("department_id").orderBy(F.desc("performed"))
    return (counts.withColumn("procedure_rank", F.rank().over(w)).where(F.col("procedure_rank") <= k)
            .orderBy("department_id", "procedure_rank"))


# --------------------------------------------------------------- scalar functions


def fn_concat(db: Db) -> DataFrame:
    """Every patient row's full name, NULL when either name part is NULL."""
    return db["patient"].select("patient_id", full_name().alias("patient_name"))


def fn_month_label(db: Db) -> DataFrame:
    """Every visit row's month as yyyy-MM text."""
    return db["clinical_visit"].select("visit_id", month_label("visit_start").alias("visit_month"))


def fn_round(db: Db) -> DataFrame:
    """Mean charged price per procedure id rounded to cents and to whole units, halves away
    from zero."""
    g = (db["visit_procedure"].groupBy("procedure_id")
         .agg(exact_mean(F.sum("unit_price"), F.count("unit_price")).alias("_mean")))
    out = g.select("procedure_id", F.round("_mean", 2).alias("mean_cents"), F.round("_mean", 0).alias("mean_whole"))
    return cast_to(out, "procedure_id bigint, mean_cents decimal(14,2), mean_whole decimal(14,0)")


def fn_coalesce(db: Db) -> DataFrame:
    """Every patient row with its balance, 0 when the patient has no invoice."""
    out = (db["patient"].select("patient_id").join(_owed(db), "patient_id", "left")
           .select("patient_id", F.coalesce("owed", F.lit(0)).alias("balance")))
    return cast_to(out, "patient_id bigint, balance decimal(21,2)")


def fn_money_subtract(db: Db) -> DataFrame:
    """Every invoice row's exact balance, total minus paid."""
    return db["invoice"].select("invoice_id", "total_amount", "paid_amount", _balance().alias("balance"))
