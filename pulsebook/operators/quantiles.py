"""Visit-length distributions, exact and approximate, and approximate distinct counts and
frequent items.

Exact nearest-rank percentiles never gather a group's values in one place: lengths are first
counted per (group, length) — a partial aggregate that collapses repeats map-side — and a
running count over those distinct lengths (bucketed by whole minutes and stitched across
buckets) finds the first length whose cumulative count reaches ``ceil(p * n)``.

The approximate variants use Spark's mergeable sketches (``percentile_approx``,
``approx_count_distinct``), which run in one pass with bounded memory per group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsebook.functions import month_label, norm_text
from pulsebook.operators.sequences import running_sum
from pulsebook.plans.analytics import minutes_between

Db = Mapping[str, DataFrame]


def visit_lengths(visits: DataFrame) -> DataFrame:
    """(visit_type, minutes) over distinct visits with an end not before their start."""
    v = (visits.select("visit_id", "visit_type", "visit_start", "visit_end").distinct()
         .where(F.col("visit_end").isNotNull() & (F.col("visit_end") >= F.col("visit_start"))))
    return v.select(norm_text("visit_type").alias("visit_type"),
                    minutes_between("visit_start", "visit_end").alias("minutes"))


def nearest_rank_percentiles(values: DataFrame, group: str, value: str,
                             probabilities: Sequence[float], names: Sequence[str],
                             bucket_width: float = 1.0) -> DataFrame:
    """Exact nearest-rank percentiles of ``value`` per ``group`` (NULL groups kept), plus the
    group size as ``n``.

    Values are counted per (group, value) first; the running count over the sorted distinct
    values is computed per (group, value bucket of ``bucket_width``) and stitched across
    buckets (:func:`pulsebook.operators.sequences.running_sum`), so no task sees a whole
    group's distinct values.
    """
    counts = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    totals = counts.groupBy(group).agg(F.sum("_c").alias("_n")).withColumnRenamed(group, "_g")
    bucket = F.floor(F.col(value) / F.lit(bucket_width))
    cum = running_sum(counts, [group], [value], bucket, "_c", "_cum")
    cum = cum.join(totals, cum[group].eqNullSafe(totals["_g"])).drop("_g")
    picks = [F.min(F.when(F.col("_cum") >= F.ceil(F.col("_n") * F.lit(p)), F.col(value))).alias(name)
             for p, name in zip(probabilities, names)]
    return cum.groupBy(group).agg(F.max("_n").alias("n"), *picks)


def visit_length_percentiles(db: Db) -> DataFrame:
    """Exact median and 90th percentile of visit length (minutes) per visit type."""
    out = nearest_rank_percentiles(visit_lengths(db["clinical_visit"]), "visit_type", "minutes",
                                   [0.5, 0.9], ["median_minutes", "p90_minutes"])
    return out.select("visit_type", F.col("n").alias("visits"), "median_minutes", "p90_minutes")


def approx_visit_length_quantiles(db: Db, accuracy: int = 1000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of visit length per type in one pass.

    ``percentile_approx`` keeps a mergeable summary per group with rank error at most
    ``n / accuracy`` and returns values that occur in the data.
    """
    lengths = visit_lengths(db["clinical_visit"])
    q = F.percentile_approx("minutes", [0.5, 0.9, 0.99], accuracy)
    out = lengths.groupBy("visit_type").agg(F.count(F.lit(1)).alias("visits"), q.alias("_q"))
    return out.select("visit_type", "visits", F.col("_q")[0].alias("q50_minutes"),
                      F.col("_q")[1].alias("q90_minutes"), F.col("_q")[2].alias("q99_minutes"))


def approx_distinct_patients_by_diagnosis(db: Db, log_size: int = 14) -> DataFrame:
    """Estimated distinct patients per diagnosis from one theta sketch each. A sketch keeps
    ``2 ** log_size`` hashes and is exact up to about that many patients."""
    pairs = (db["visit_diagnosis"].select("visit_id", "diagnosis_id")
             .join(db["clinical_visit"].select("visit_id", "patient_id"), "visit_id"))
    sketch = F.theta_sketch_estimate(F.theta_sketch_agg("patient_id", log_size))
    return pairs.groupBy("diagnosis_id").agg(sketch.cast("long").alias("approx_patients"))


def frequent_procedures(db: Db, min_share: float = 0.05) -> DataFrame:
    """Procedures holding at least ``min_share`` of a month's performed procedures.

    Counts per (month, procedure) come from one partially aggregated pass; there are at most
    a few hundred procedures per month, so the month totals and shares are taken over that
    small aggregate. The counts are exact, which is within any error bound.
    """
    counts = (db["visit_procedure"]
              .groupBy(month_label("performed_at").alias("perform_month"), "procedure_id")
              .agg(F.count(F.lit(1)).alias("estimated_rows")))
    total = F.sum("estimated_rows").over(Window.partitionBy("perform_month"))
    return (counts.withColumn("_share", F.col("estimated_rows") / total)
            .where(F.col("_share") >= min_share).drop("_share"))

