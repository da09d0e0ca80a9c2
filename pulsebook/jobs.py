"""Runnable jobs: each takes a session and the folder holding the raw clinic tables.

These are the entry points a scheduler calls. Each reads the tables it needs under their
declared schema and returns the job's result as a ``DataFrame``; jobs that write (loads,
referential actions, report runs) do so under the session's work folder
(:mod:`pulsebook.session`) and return a summary of what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsebook.functions import cast_to
from pulsebook.plans import payers_and_staff, reports
from pulsebook.sources.tables import load_db

AS_OF = "2026-01-01"


def department_monthly_billing(spark: SparkSession, base: str) -> DataFrame:
    return reports.department_monthly_billing(load_db(spark, base))


def patient_bp_trend(spark: SparkSession, base: str) -> DataFrame:
    return reports.patient_bp_trend(load_db(spark, base))


def department_revenue_risk(spark: SparkSession, base: str) -> DataFrame:
    return reports.department_revenue_risk(load_db(spark, base))


def patient_utilization(spark: SparkSession, base: str) -> DataFrame:
    return reports.patient_utilization(load_db(spark, base))


def above_average_procedures(spark: SparkSession, base: str) -> DataFrame:
    return reports.above_average_procedures(load_db(spark, base))


def latest_diagnosis(spark: SparkSession, base: str) -> DataFrame:
    return reports.latest_diagnosis(load_db(spark, base))


def top_billed_visits(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_billed_visits(load_db(spark, base))


def patient_outstanding_correlated(spark: SparkSession, base: str) -> DataFrame:
    return reports.patient_outstanding_correlated(load_db(spark, base))


def patient_outstanding(spark: SparkSession, base: str) -> DataFrame:
    return reports.patient_outstanding(load_db(spark, base))


def monthly_department_revenue(spark: SparkSession, base: str) -> DataFrame:
    return reports.monthly_department_revenue(load_db(spark, base))


def patient_ages(spark: SparkSession, base: str) -> DataFrame:
    return reports.patient_ages(load_db(spark, base), as_of=AS_OF)


def patient_age_lookup(spark: SparkSession, base: str, patient_id: int = 1) -> DataFrame:
    return reports.patient_age_lookup(load_db(spark, base), patient_id, as_of=AS_OF)


# ------------------------------------------------------------------ rule checks


def _check(spark: SparkSession, base: str, *families: str) -> DataFrame:
    from pulsebook.operators import validate

    return cast_to(validate.check(load_db(spark, base), families), validate.VIOLATION_SCHEMA)


def check_not_null(spark: SparkSession, base: str) -> DataFrame:
    return _check(spark, base, "not_null")


def check_length(spark: SparkSession, base: str) -> DataFrame:
    return _check(spark, base, "length")


def check_primary_key(spark: SparkSession, base: str) -> DataFrame:
    return _check(spark, base, "primary_key")


def check_unique(spark: SparkSession, base: str) -> DataFrame:
    return _check(spark, base, "unique")


def check_foreign_keys(spark: SparkSession, base: str) -> DataFrame:
    return _check(spark, base, "foreign_key")


def check_domain(spark: SparkSession, base: str) -> DataFrame:
    return _check(spark, base, "domain")


def check_pattern(spark: SparkSession, base: str) -> DataFrame:
    return _check(spark, base, "pattern")


def check_range(spark: SparkSession, base: str) -> DataFrame:
    return _check(spark, base, "range")


def check_interval(spark: SparkSession, base: str) -> DataFrame:
    return _check(spark, base, "interval")


def check_paired_columns(spark: SparkSession, base: str) -> DataFrame:
    return _check(spark, base, "paired")


def check_paid_within_total(spark: SparkSession, base: str) -> DataFrame:
    return _check(spark, base, "paid")


def integrity_audit(spark: SparkSession, base: str) -> DataFrame:
    from pulsebook.operators import validate

    return cast_to(validate.integrity_audit(load_db(spark, base)), validate.VIOLATION_SCHEMA)


# ----------------------------------------------------------------- loading


def scan_typed_table(spark: SparkSession, base: str, table: str = "clinical_visit") -> DataFrame:
    from pulsebook.sources.tables import scan_table

    return scan_table(spark, base, table)


def conform_types(spark: SparkSession, base: str) -> DataFrame:
    from pulsebook.operators.load import conform_birth_dates

    return conform_birth_dates(load_db(spark, base)["patient"])


def load_clinic_tables(spark: SparkSession, base: str) -> DataFrame:
    from pulsebook.operators.load import load_tables
    from pulsebook.session import work_dir

    return load_tables(load_db(spark, base), work_dir(spark, "load_clinic_tables"))


def write_clinic_tables(spark: SparkSession, base: str, namespace: str = "pulsebook_clinic") -> DataFrame:
    from pulsebook.schema import TABLE_NAMES
    from pulsebook.session import work_dir
    from pulsebook.sources.tables import write_tables

    back = write_tables(spark, load_db(spark, base), namespace, work_dir(spark, "write_clinic_tables"))
    rows = [(t, back[t].count()) for t in TABLE_NAMES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def quarantine_invalid_rows(spark: SparkSession, base: str) -> DataFrame:
    from pulsebook.operators.quarantine import split_visits
    from pulsebook.session import work_dir

    return split_visits(load_db(spark, base)["clinical_visit"], work_dir(spark, "quarantine"))


def register_report_views(spark: SparkSession, base: str) -> DataFrame:
    from pulsebook.plans.views import register_views, view_row_counts

    register_views(spark, base)
    return view_row_counts(spark)


def clinic_reporting_run(spark: SparkSession, base: str) -> DataFrame:
    from pulsebook.plans.run import reporting_run
    from pulsebook.session import stable_dir

    return reporting_run(spark, load_db(spark, base), stable_dir(spark, "clinic_reporting_run"))


# --------------------------------------------------------------- analytics


def _analytics(name: str, spark: SparkSession, base: str, **kw) -> DataFrame:
    from pulsebook.plans import analytics

    return getattr(analytics, name)(load_db(spark, base), **kw)


def invoice_line_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return _analytics("invoice_line_reconciliation", spark, base)


def unbilled_visits(spark: SparkSession, base: str) -> DataFrame:
    return _analytics("unbilled_visits", spark, base)


def receivables_aging(spark: SparkSession, base: str) -> DataFrame:
    return _analytics("receivables_aging", spark, base, as_of=AS_OF)


def payer_mix_monthly(spark: SparkSession, base: str) -> DataFrame:
    return _analytics("payer_mix_monthly", spark, base)


def billing_rollup(spark: SparkSession, base: str) -> DataFrame:
    return _analytics("billing_rollup", spark, base)


def cumulative_department_revenue(spark: SparkSession, base: str) -> DataFrame:
    return _analytics("cumulative_department_revenue", spark, base)


def procedure_price_variance(spark: SparkSession, base: str) -> DataFrame:
    return _analytics("procedure_price_variance", spark, base)


def procedure_mix_by_department(spark: SparkSession, base: str) -> DataFrame:
    return _analytics("procedure_mix_by_department", spark, base)


def provider_monthly_workload(spark: SparkSession, base: str) -> DataFrame:
    return _analytics("provider_monthly_workload", spark, base)


def visit_status_rates(spark: SparkSession, base: str) -> DataFrame:
    return _analytics("visit_status_rates", spark, base)


def schedule_punctuality(spark: SparkSession, base: str) -> DataFrame:
    return _analytics("schedule_punctuality", spark, base)


def bp_visit_deltas(spark: SparkSession, base: str) -> DataFrame:
    return _analytics("bp_visit_deltas", spark, base)


def patient_bp_slope(spark: SparkSession, base: str) -> DataFrame:
    return _analytics("patient_bp_slope", spark, base)


def diagnosis_prevalence_monthly(spark: SparkSession, base: str) -> DataFrame:
    return _analytics("diagnosis_prevalence_monthly", spark, base)


def diagnosis_pairs(spark: SparkSession, base: str) -> DataFrame:
    return _analytics("diagnosis_pairs", spark, base)


def return_visits_within_days(spark: SparkSession, base: str) -> DataFrame:
    return _analytics("return_visits_within_days", spark, base)


def care_episodes(spark: SparkSession, base: str) -> DataFrame:
    return _analytics("care_episodes", spark, base)


def patient_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    return _analytics("patient_cohort_retention", spark, base)


def department_daily_census(spark: SparkSession, base: str) -> DataFrame:
    return _analytics("department_daily_census", spark, base)


# ---------------------------------------------------- dedup, coverage, identity


def dedup_exact_rows(spark: SparkSession, base: str, table: str = "visit_procedure") -> DataFrame:
    from pulsebook.operators.dedup import dedup_exact

    return dedup_exact(load_db(spark, base)[table])


def invoice_payment_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Store the invoices as first delivered, then upsert the rows that arrive with payments
    into that table, and return the stored result."""
    from pulsebook.functions import current_invoice_order
    from pulsebook.operators.dedup import upsert
    from pulsebook.schema import spec
    from pulsebook.session import written

    inv = load_db(spark, base)["invoice"]
    order = current_invoice_order(*spec("invoice").column_names)
    stored = written(upsert(None, inv.where("paid_at IS NULL"), "invoice_id", order), "invoice")
    return written(upsert(stored, inv.where("paid_at IS NOT NULL"), "invoice_id", order), "invoice")


def coverage_at_visit(spark: SparkSession, base: str) -> DataFrame:
    from pulsebook.operators.coverage import coverage_at_visit as run

    return cast_to(run(load_db(spark, base)),
                   "visit_id bigint, patient_id bigint, visit_start timestamp_ntz, covering_rows bigint, "
                   "plan_id bigint, member_id string")


def overlapping_coverage(spark: SparkSession, base: str) -> DataFrame:
    from pulsebook.operators.coverage import overlapping_coverage as run

    return cast_to(run(load_db(spark, base)), "patient_id bigint, overlapping_pairs bigint")


def uncovered_visits(spark: SparkSession, base: str) -> DataFrame:
    from pulsebook.operators.coverage import uncovered_visits as run

    return cast_to(run(load_db(spark, base)),
                   "department_id bigint, visit_month string, visits bigint, uncovered bigint, "
                   "uncovered_share double")


def duplicate_patient_candidates(spark: SparkSession, base: str) -> DataFrame:
    from pulsebook.operators.identity import duplicate_candidates

    return cast_to(duplicate_candidates(load_db(spark, base)["patient"]),
                   "patient_id bigint, candidate_group bigint, group_size bigint")


def patient_identity_clusters(spark: SparkSession, base: str) -> DataFrame:
    from pulsebook.operators.identity import identity_clusters

    return cast_to(identity_clusters(load_db(spark, base)["patient"]),
                   "patient_id bigint, cluster_id bigint")


# ------------------------------------------------------- quantiles and sketches


def visit_length_percentiles(spark: SparkSession, base: str) -> DataFrame:
    from pulsebook.operators.quantiles import visit_length_percentiles as run

    return cast_to(run(load_db(spark, base)),
                   "visit_type string, visits bigint, median_minutes double, p90_minutes double")


def approx_visit_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    from pulsebook.operators.quantiles import approx_visit_length_quantiles as run

    return cast_to(run(load_db(spark, base)),
                   "visit_type string, visits bigint, q50_minutes double, q90_minutes double, "
                   "q99_minutes double")


def approx_distinct_patients_by_diagnosis(spark: SparkSession, base: str) -> DataFrame:
    from pulsebook.operators.quantiles import approx_distinct_patients_by_diagnosis as run

    return cast_to(run(load_db(spark, base)), "diagnosis_id bigint, approx_patients bigint")


def approx_top_procedures(spark: SparkSession, base: str) -> DataFrame:
    from pulsebook.operators.quantiles import frequent_procedures

    return cast_to(frequent_procedures(load_db(spark, base)),
                   "perform_month string, procedure_id bigint, estimated_rows bigint")


def invoice_audit_sample(spark: SparkSession, base: str, fraction: float = 0.01,
                         seed: int = 20260101) -> DataFrame:
    from pulsebook.operators.sampling import invoice_audit_sample as run

    return cast_to(run(load_db(spark, base), fraction, seed), "invoice_id bigint, department_id bigint")


# ----------------------------------------------------------------- streaming


def _stream_dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    from pulsebook.session import work_dir

    root = work_dir(spark, label)
    return f"{root}/sink", f"{root}/checkpoint"


def incremental_visit_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Ingest visit files into a stored table; the second run is a restart that must find
    nothing new, so the stored rows equal the input exactly once."""
    from pulsebook.sources.tables import table_path
    from pulsebook.streaming.streams import ingest_files

    sink, checkpoint = _stream_dirs(spark, "visit_ingest")
    source = table_path(base, "clinical_visit")
    ingest_files(spark, source, "clinical_visit", sink, checkpoint, base_path=base)
    return ingest_files(spark, source, "clinical_visit", sink, checkpoint, base_path=base)


def receivables_rollforward(spark: SparkSession, base: str) -> DataFrame:
    return payers_and_staff.receivables_rollforward(load_db(spark, base))


def provider_double_bookings(spark: SparkSession, base: str) -> DataFrame:
    from pulsebook.plans import scheduling

    return scheduling.provider_double_bookings(load_db(spark, base))


def research_extract(spark: SparkSession, base: str) -> DataFrame:
    """The extract under the secret kept in the work folder, so that later extracts use the same patient codes."""
    from pulsebook.plans import research
    from pulsebook.session import stable_dir

    return research.research_extract(load_db(spark, base), research.stored_secret(spark, stable_dir(spark, "research_secret")))


def payer_plan_mix(spark: SparkSession, base: str) -> DataFrame:
    return payers_and_staff.payer_plan_mix(load_db(spark, base))


def provider_department_mismatch(spark: SparkSession, base: str) -> DataFrame:
    return payers_and_staff.provider_department_mismatch(load_db(spark, base))


def posting_plan_audit(spark: SparkSession, base: str) -> DataFrame:
    return payers_and_staff.posting_plan_audit(load_db(spark, base))


def merge_duplicate_patients(spark: SparkSession, base: str) -> DataFrame:
    from pulsebook.operators.identity import merge_duplicates
    from pulsebook.session import work_dir

    db = load_db(spark, base)
    return merge_duplicates(db["patient"], db["clinical_visit"], db["insurance_coverage"], work_dir(spark, "merged_patients"))


def stream_department_billing(spark: SparkSession, base: str) -> DataFrame:
    from pulsebook.sources.tables import table_path
    from pulsebook.streaming.streams import department_billing_stream, table_stream

    sink, checkpoint = _stream_dirs(spark, "stream_billing")
    inv = table_stream(spark, table_path(base, "invoice"), "invoice", base_path=base)
    out = department_billing_stream(spark, inv, load_db(spark, base), sink, checkpoint)
    return cast_to(out, "department_name string, billing_month string, total_invoices bigint, "
                        "total_billed_amount decimal(20,2), total_paid_amount decimal(20,2)")


def stream_hourly_visit_counts(spark: SparkSession, base: str) -> DataFrame:
    from pulsebook.sources.tables import table_path
    from pulsebook.streaming.streams import hourly_visit_counts_stream, table_stream

    sink, checkpoint = _stream_dirs(spark, "stream_hourly")
    visits = table_stream(spark, table_path(base, "clinical_visit"), "clinical_visit", base_path=base)
    return cast_to(hourly_visit_counts_stream(spark, visits, sink, checkpoint),
                   "department_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, visits bigint")


def stream_late_visit_windows(spark: SparkSession, base: str) -> DataFrame:
    from pulsebook.sources.tables import table_path
    from pulsebook.streaming.streams import closed_hourly_visit_counts_stream, table_stream

    sink, checkpoint = _stream_dirs(spark, "stream_closed_hours")
    visits = table_stream(spark, table_path(base, "clinical_visit"), "clinical_visit", base_path=base)
    return cast_to(closed_hourly_visit_counts_stream(spark, visits, sink, checkpoint),
                   "department_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, visits bigint")


def stream_vitals_validation(spark: SparkSession, base: str) -> DataFrame:
    from pulsebook.session import work_dir
    from pulsebook.sources.tables import table_path
    from pulsebook.streaming.streams import table_stream, validate_vitals_stream

    root = work_dir(spark, "stream_vitals")
    vitals = table_stream(spark, table_path(base, "visit_vitals"), "visit_vitals", base_path=base)
    out = validate_vitals_stream(spark, vitals, f"{root}/clean", f"{root}/quarantine", f"{root}/checkpoint")
    return cast_to(out, "visit_id bigint, systolic_bp smallint, diastolic_bp smallint, heart_rate_bpm smallint, "
                        "recorded_at timestamp_ntz, broken_rule string")


def stream_visit_diagnosis_dedup(spark: SparkSession, base: str) -> DataFrame:
    from pulsebook.sources.tables import table_path
    from pulsebook.streaming.streams import dedup_stream, table_stream

    sink, checkpoint = _stream_dirs(spark, "stream_dedup")
    rows = table_stream(spark, table_path(base, "visit_diagnosis"), "visit_diagnosis", base_path=base)
    return dedup_stream(spark, rows, sink, checkpoint)


def stream_patient_balance(spark: SparkSession, base: str) -> DataFrame:
    from pulsebook.sources.tables import table_path
    from pulsebook.streaming.streams import patient_balance_stream, table_stream

    sink, checkpoint = _stream_dirs(spark, "stream_balance")
    inv = table_stream(spark, table_path(base, "invoice"), "invoice", base_path=base)
    out = patient_balance_stream(spark, inv, load_db(spark, base)["clinical_visit"], sink, checkpoint)
    return cast_to(out, "patient_id bigint, invoices bigint, outstanding decimal(38,2)")


# -------------------------------------------------------------------- models


def no_show_model(spark: SparkSession, base: str) -> DataFrame:
    from pulsebook.operators.models import no_show_model as train
    from pulsebook.session import work_dir

    run = train(load_db(spark, base), model_dir=work_dir(spark, "no_show_model"))
    return cast_to(run.scores, "visit_id bigint, no_show_probability double")


def unpaid_invoice_model(spark: SparkSession, base: str) -> DataFrame:
    from pulsebook.operators.models import unpaid_invoice_model as train
    from pulsebook.session import work_dir

    run = train(load_db(spark, base), model_dir=work_dir(spark, "unpaid_invoice_model"))
    return cast_to(run.scores, "invoice_id bigint, unpaid_probability double")


def patient_utilization_clusters(spark: SparkSession, base: str) -> DataFrame:
    from pulsebook.operators.models import utilization_clusters

    return cast_to(utilization_clusters(load_db(spark, base)), "patient_id bigint, cluster int")


# ------------------------------------------------------------ building blocks


def _block(name: str, spark: SparkSession, base: str) -> DataFrame:
    from pulsebook.plans import building_blocks

    return getattr(building_blocks, name)(load_db(spark, base))


def project_alias(spark: SparkSession, base: str) -> DataFrame:
    return _block("project_alias", spark, base)


def filter_compare(spark: SparkSession, base: str) -> DataFrame:
    return _block("filter_compare", spark, base)


def filter_in(spark: SparkSession, base: str) -> DataFrame:
    return _block("filter_in", spark, base)


def filter_between(spark: SparkSession, base: str) -> DataFrame:
    return _block("filter_between", spark, base)


def filter_like(spark: SparkSession, base: str) -> DataFrame:
    return _block("filter_like", spark, base)


def filter_null(spark: SparkSession, base: str) -> DataFrame:
    return _block("filter_null", spark, base)


def case_bands(spark: SparkSession, base: str) -> DataFrame:
    return _block("case_bands", spark, base)


def case_text_or_number(spark: SparkSession, base: str) -> DataFrame:
    return _block("case_text_or_number", spark, base)


def derived_table(spark: SparkSession, base: str) -> DataFrame:
    return _block("derived_table", spark, base)


def join_inner(spark: SparkSession, base: str) -> DataFrame:
    return _block("join_inner", spark, base)


def join_multiway(spark: SparkSession, base: str) -> DataFrame:
    return _block("join_multiway", spark, base)


def join_left(spark: SparkSession, base: str) -> DataFrame:
    return _block("join_left", spark, base)


def join_left_chain(spark: SparkSession, base: str) -> DataFrame:
    return _block("join_left_chain", spark, base)


def join_preaggregated(spark: SparkSession, base: str) -> DataFrame:
    return _block("join_preaggregated", spark, base)


def subquery_scalar(spark: SparkSession, base: str) -> DataFrame:
    return _block("subquery_scalar", spark, base)


def subquery_correlated_max(spark: SparkSession, base: str) -> DataFrame:
    return _block("subquery_correlated_max", spark, base)


def subquery_correlated_sum(spark: SparkSession, base: str) -> DataFrame:
    return _block("subquery_correlated_sum", spark, base)


def group_by_columns(spark: SparkSession, base: str) -> DataFrame:
    return _block("group_by_columns", spark, base)


def group_by_expression(spark: SparkSession, base: str) -> DataFrame:
    return _block("group_by_expression", spark, base)


def agg_sum(spark: SparkSession, base: str) -> DataFrame:
    return _block("agg_sum", spark, base)


def agg_count(spark: SparkSession, base: str) -> DataFrame:
    return _block("agg_count", spark, base)


def agg_count_distinct(spark: SparkSession, base: str) -> DataFrame:
    return _block("agg_count_distinct", spark, base)


def agg_avg(spark: SparkSession, base: str) -> DataFrame:
    return _block("agg_avg", spark, base)


def agg_max(spark: SparkSession, base: str) -> DataFrame:
    return _block("agg_max", spark, base)


def agg_global(spark: SparkSession, base: str) -> DataFrame:
    return _block("agg_global", spark, base)


def having_aggregate(spark: SparkSession, base: str) -> DataFrame:
    return _block("having_aggregate", spark, base)


def having_alias(spark: SparkSession, base: str) -> DataFrame:
    return _block("having_alias", spark, base)


def window_rank(spark: SparkSession, base: str) -> DataFrame:
    return _block("window_rank", spark, base)


def sort_multi_key(spark: SparkSession, base: str) -> DataFrame:
    return _block("sort_multi_key", spark, base)


def top_k_per_group(spark: SparkSession, base: str) -> DataFrame:
    return _block("top_k_per_group", spark, base)


def fn_concat(spark: SparkSession, base: str) -> DataFrame:
    return _block("fn_concat", spark, base)


def fn_month_label(spark: SparkSession, base: str) -> DataFrame:
    return _block("fn_month_label", spark, base)


def fn_round(spark: SparkSession, base: str) -> DataFrame:
    return _block("fn_round", spark, base)


def fn_coalesce(spark: SparkSession, base: str) -> DataFrame:
    return _block("fn_coalesce", spark, base)


def fn_money_subtract(spark: SparkSession, base: str) -> DataFrame:
    return _block("fn_money_subtract", spark, base)


# ------------------------------------------------------- line-level billing audit


def billed_unperformed_procedures(spark: SparkSession, base: str) -> DataFrame:
    return _analytics("billed_unperformed_procedures", spark, base)


def unbilled_procedures(spark: SparkSession, base: str) -> DataFrame:
    return _analytics("unbilled_procedures", spark, base)


# ------------------------------------------------------------- warehouse and routines


def load_clean_warehouse(spark: SparkSession, base: str) -> DataFrame:
    """Store the sound rows of all fourteen tables and set the others aside, with counts by table."""
    from pulsebook.operators.warehouse import load_clean_tables
    from pulsebook.session import work_dir

    return load_clean_tables(spark, load_db(spark, base), work_dir(spark, "clean_warehouse"))


def visit_mart(spark: SparkSession, base: str) -> DataFrame:
    """Load the clean tables, and store one wide row for each of their visits."""
    from pulsebook.operators.warehouse import LOAD_ORDER, load_clean_tables, stored_rows
    from pulsebook.plans import mart
    from pulsebook.session import work_dir, written

    folder = work_dir(spark, "visit_mart")
    load_clean_tables(spark, load_db(spark, base), folder)
    return written(mart.visit_mart({t: stored_rows(spark, folder, t) for t in LOAD_ORDER}), "visit-mart")


def clinic_sql_routines(spark: SparkSession, base: str) -> DataFrame:
    """Publish the age and revenue routines over stored tables, call both from another session, and total what they give."""
    from pulsebook.plans import routines
    from pulsebook.session import work_dir
    from pulsebook.sources.tables import table_path, write_table

    db, folder = load_db(spark, base), work_dir(spark, "sql_routines")
    for name in routines.TABLES:
        write_table(db[name], table_path(folder, name), name)
    routines.publish_routines(spark, "pulsebook_routines", folder)
    other = spark.newSession()
    other.sql("USE pulsebook_routines")
    calls = other.sql(f"""
        SELECT '{routines.AGE}' AS routine, count(*) AS row_count,
               CAST(sum({routines.AGE}(patient_id, DATE'{AS_OF}')) AS DECIMAL(38,2)) AS total
        FROM (SELECT DISTINCT patient_id FROM parquet.`{table_path(folder, "patient")}`)
        UNION ALL
        SELECT '{routines.REVENUE}', count(*), CAST(sum(total_billed_amount) AS DECIMAL(38,2))
        FROM {routines.REVENUE}(DATE'2025-06-01', DATE'2026-02-28')""")
    return spark.createDataFrame(calls.collect(), calls.schema)
