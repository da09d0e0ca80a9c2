"""Reports on who pays and who works where: receivables month by month, money per insurance plan, visits outside a
provider's postings, and the declared rules of postings and plans."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsebook.functions import cast_to, month_label, norm_text, row_key
from pulsebook.operators.coverage import coverage_at_visit
from pulsebook.operators.validate import ALL_FAMILIES, check
from pulsebook.plans.analytics import current_invoices
from pulsebook.schema import spec

Db = Mapping[str, DataFrame]


def receivables_rollforward(db: Db) -> DataFrame:
    """Opening balance, billed, received and closing balance of each department and calendar month.

    An invoice is billed when issued and received when paid, or when issued if no payment time is known. Invoices without a
    visit form a department of their own (NULL). Months without any money between the first and the last are listed too.
    """
    places = db["clinical_visit"].select("visit_id", "department_id").distinct()

    def month(at):
        return F.year(at) * 12 + F.month(at) - 1

    none = F.lit(0).cast("decimal(10,2)")
    moves = F.array(F.struct(month("issued_at").alias("m"), F.col("total_amount").alias("billed"), none.alias("received"),
                             F.lit(1).alias("issued")),
                    F.struct(month(F.coalesce("paid_at", "issued_at")).alias("m"), none.alias("billed"),
                             F.col("paid_amount").alias("received"), F.lit(0).alias("issued")))
    monthly = (current_invoices(db).join(places, "visit_id", "left").select("department_id", F.inline(moves))
               .groupBy("department_id", "m")
               .agg(F.sum("billed").alias("billed"), F.sum("received").alias("received"), F.max("issued").alias("issued"))
               .where("m IS NOT NULL AND (issued = 1 OR received <> 0)").drop("issued"))
    idle = (monthly.groupBy("department_id").agg(F.sequence(F.min("m"), F.max("m")).alias("months"))
            .select("department_id", F.explode("months").alias("m"), none.alias("billed"), none.alias("received")))
    # One row per department and month is left, so a department's whole history is a small window.
    so_far = Window.partitionBy("department_id").orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = (monthly.unionByName(idle).groupBy("department_id", "m")
           .agg(F.sum("billed").alias("billed"), F.sum("received").alias("received"))
           .withColumn("closing_balance", F.sum(F.col("billed") - F.col("received")).over(so_far))
           .withColumn("opening_balance", F.col("closing_balance") - F.col("billed") + F.col("received"))
           .withColumn("month", F.format_string("%04d-%02d", F.floor(F.col("m") / 12), F.col("m") % 12 + 1)))
    return cast_to(out, "department_id bigint, month string, opening_balance decimal(38,2), billed decimal(38,2), "
                        "received decimal(38,2), closing_balance decimal(38,2)")


def payer_plan_mix(db: Db) -> DataFrame:
    """Invoices, billed and received money per visit month, payer and plan type of the coverage in force at the visit.

    Payer and type are NULL for visits without coverage and for plans that no insurer lists.
    """
    plans = db["insurance_plan"].select("plan_id", norm_text("payer_name").alias("payer_name"),
                                        norm_text("plan_type").alias("plan_type")).distinct()
    visits = coverage_at_visit(db).select("visit_id", "visit_start", "plan_id")
    out = (current_invoices(db).join(visits, "visit_id").join(plans, "plan_id", "left")
           .groupBy(month_label("visit_start").alias("billing_month"), "payer_name", "plan_type")
           .agg(F.count_distinct("invoice_id").alias("total_invoices"), F.sum("total_amount").alias("total_billed_amount"),
                F.sum("paid_amount").alias("total_paid_amount")))
    return cast_to(out, "billing_month string, payer_name string, plan_type string, total_invoices bigint, "
                        "total_billed_amount decimal(38,2), total_paid_amount decimal(38,2)")


def provider_department_mismatch(db: Db) -> DataFrame:
    """Visits on a day when their provider held no posting in the visit's department."""
    visits = db["clinical_visit"].select("visit_id", "provider_id", "department_id", "visit_start").distinct()
    posted = db["staff_assignment"].distinct()
    day = F.to_date(visits["visit_start"])
    covers = [visits["provider_id"] == posted["provider_id"], visits["department_id"] == posted["department_id"],
              day >= posted["start_date"], posted["end_date"].isNull() | (day <= posted["end_date"])]
    return visits.join(posted, covers, "left_anti")


def posting_plan_audit(db: Db) -> DataFrame:
    """Every broken rule of staff postings and insurance plans, and coverage rows that name an unknown plan."""
    coverage = db["insurance_coverage"]
    unknown = (coverage.where("plan_id IS NOT NULL").join(db["insurance_plan"].select("plan_id"), "plan_id", "left_anti")
               .select(F.lit("insurance_coverage").alias("table_name"), F.lit("foreign_key:plan_id").alias("rule"),
                       row_key(coverage, spec("insurance_coverage").primary_key).alias("row_key")))
    return check(db, ALL_FAMILIES, ["staff_assignment", "insurance_plan"]).unionByName(unknown.distinct())
