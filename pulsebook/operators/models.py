"""Learned scores and patient segments with Spark ML.

* :func:`no_show_model` — probability that a booked visit ends as a no-show, learned from
  past visit outcomes.
* :func:`unpaid_invoice_model` — probability that an open invoice stays unpaid, learned
  from settled invoices.
* :func:`utilization_clusters` — k-means segments of patients by visit and procedure
  intensity, refined until every patient sits with its nearest cluster mean.

Features are built with DataFrame joins and aggregates and use nothing recorded after the
moment being scored. Models are logistic regressions in an ML ``Pipeline`` (distributed
training, Arrow-free JVM scoring); each training run reports holdout area under the ROC
curve and log loss, and saves the fitted pipeline with its metrics.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsebook.functions import age_in_years, norm_text, ntz_literal, strict_iso_date
from pulsebook.operators.sequences import previous_row, running_sum
from pulsebook.plans.analytics import current_invoices, days_between, minutes_between
from pulsebook.session import cut_lineage, written

Db = Mapping[str, DataFrame]

NO_SHOW_CUTOFF = "2025-07-01"


@dataclass
class ModelRun:
    scores: DataFrame
    metrics: dict
    model: PipelineModel


def _cutoff(d) -> dt.datetime:
    day = d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))
    return dt.datetime.combine(day, dt.time())


def _pipeline(categorical: list[str], numeric: list[str]) -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in categorical]
    ohe = OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical],
                        outputCols=[f"{c}_oh" for c in categorical], handleInvalid="keep")
    raw = VectorAssembler(inputCols=numeric, outputCol="_num", handleInvalid="keep")
    scaled = StandardScaler(inputCol="_num", outputCol="_num_s", withMean=True, withStd=True)
    feats = VectorAssembler(inputCols=["_num_s"] + [f"{c}_oh" for c in categorical], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)
    return Pipeline(stages=idx + [ohe, raw, scaled, feats, lr])


def _positive_probability(pred: DataFrame) -> DataFrame:
    return pred.withColumn("_p", vector_to_array("probability")[1])


def roc_auc(pred: DataFrame, score: str = "_p", label: str = "label", bins: int = 10_000) -> float | None:
    """Area under the ROC curve from a histogram of scores: one grouped count of positives
    and negatives per score bin (at most ``bins`` + 1 rows reach the driver), then the
    trapezoid rule over the bins from the highest score down. Scores in one bin count as
    tied, which shifts the area by at most the share of pairs sharing a bin."""
    hist = (pred.groupBy(F.floor(F.col(score) * bins).alias("_bin"))
            .agg(F.sum(F.col(label)).alias("pos"), F.sum(1 - F.col(label)).alias("neg"))
            .collect())
    pos = sum(r.pos for r in hist)
    neg = sum(r.neg for r in hist)
    if not pos or not neg:
        return None
    area, tp = 0.0, 0.0
    for r in sorted(hist, key=lambda r: -r._bin):
        area += r.neg * (tp + r.pos / 2.0)
        tp += r.pos
    return area / (pos * neg)


def _holdout_metrics(model: PipelineModel, holdout: DataFrame) -> dict:
    if holdout.isEmpty():
        return {"holdout_rows": 0, "auc": None, "log_loss": None}
    pred = _positive_probability(model.transform(holdout))
    eps = 1e-15
    p = F.least(F.greatest(F.col("_p"), F.lit(eps)), F.lit(1 - eps))
    ll = pred.agg(F.avg(-(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))).alias("ll"),
                  F.count(F.lit(1)).alias("n")).first()
    return {"holdout_rows": ll["n"], "auc": roc_auc(pred), "log_loss": ll["ll"]}


def _save(spark, model: PipelineModel, metrics: dict, model_dir: str | None) -> None:
    """Save the fitted pipeline and its holdout metrics side by side."""
    if not model_dir:
        return
    model.write().overwrite().save(f"{model_dir}/model")
    rows = [(k, None if v is None else float(v)) for k, v in metrics.items()]
    spark.createDataFrame(rows, "metric string, value double").coalesce(1).write.mode(
        "overwrite").json(f"{model_dir}/metrics")


# ------------------------------------------------------------------ no-shows


def visit_features(db: Db) -> DataFrame:
    """One row per visit_id with features known when the visit is booked: type, department,
    timing, schedule length, patient age and sex, and the patient's earlier visit count and
    gap since the previous visit (from visit starts only, never outcomes)."""
    v = db["clinical_visit"]
    first = (v.groupBy("visit_id")
             .agg(F.min(F.struct("visit_start", "patient_id", "department_id", "visit_type",
                                 "scheduled_start", "scheduled_end")).alias("_r"))
             .select("visit_id", "_r.*"))
    starts = first.select("patient_id", "visit_start").distinct().withColumn("_one", F.lit(1))
    day = F.to_date("visit_start")
    history = running_sum(previous_row(starts, ["patient_id"], ["visit_start"], day, ["visit_start"]),
                          ["patient_id"], ["visit_start"], day, "_one", "_seen")
    history = history.select(
        "patient_id", "visit_start", (F.col("_seen") - 1).cast("double").alias("prior_visits"),
        F.coalesce(days_between(F.col("prev_visit_start"), F.col("visit_start")), F.lit(-1.0))
        .alias("days_since_prev"))
    people = (db["patient"].groupBy("patient_id")
              .agg(F.min(strict_iso_date("date_of_birth")).alias("_dob"),
                   F.min(norm_text("sex")).alias("sex")))
    f = (first.join(history, ["patient_id", "visit_start"], "left")
         .join(people, "patient_id", "left"))
    return f.select(
        "visit_id", "visit_start",
        F.coalesce(norm_text("visit_type"), F.lit("?")).alias("visit_type"),
        F.coalesce(F.col("department_id").cast("string"), F.lit("?")).alias("department"),
        F.coalesce("sex", F.lit("?")).alias("sex"),
        F.hour("visit_start").cast("double").alias("hour"),
        F.dayofweek("visit_start").cast("double").alias("weekday"),
        F.coalesce(minutes_between("scheduled_start", "scheduled_end"), F.lit(0.0)).alias("sched_minutes"),
        F.col("scheduled_start").isNotNull().cast("double").alias("has_schedule"),
        F.coalesce(age_in_years("_dob", F.to_date("visit_start")).cast("double"), F.lit(-1.0)).alias("age"),
        F.coalesce("prior_visits", F.lit(0.0)).alias("prior_visits"),
        F.coalesce("days_since_prev", F.lit(-1.0)).alias("days_since_prev"))


def no_show_model(db: Db, cutoff=NO_SHOW_CUTOFF, model_dir: str | None = None) -> ModelRun:
    """Train on labelled visits before ``cutoff``, evaluate on later ones, score booked visits.

    Labels per distinct visit_id: 1 for NO_SHOW, 0 for COMPLETED; a visit with both is left
    out. Status is only ever a label, never a feature.
    """
    status = norm_text("visit_status")
    outcome = (db["clinical_visit"].groupBy("visit_id")
               .agg(F.max((status == "NO_SHOW").cast("int")).alias("_ns"),
                    F.max((status == "COMPLETED").cast("int")).alias("_ok"),
                    F.max((status == "BOOKED").cast("int")).alias("_booked")))
    # Materialised once: the fits, the holdout and the scoring each read it.
    feats = cut_lineage(visit_features(db).join(outcome, "visit_id"))
    labelled = (feats.where((F.col("_ns") + F.col("_ok")) == 1)
                .withColumn("label", F.col("_ns").cast("double")))
    cut = ntz_literal(_cutoff(cutoff))
    train = labelled.where(F.col("visit_start") < cut)
    holdout = labelled.where(F.col("visit_start") >= cut)
    pipe = _pipeline(["visit_type", "department", "sex"],
                     ["hour", "weekday", "sched_minutes", "has_schedule", "age", "prior_visits",
                      "days_since_prev"])
    model = pipe.fit(train)
    metrics = _holdout_metrics(model, holdout)
    _save(feats.sparkSession, model, metrics, model_dir)
    booked = feats.where(F.col("_booked") == 1)
    scores = _positive_probability(model.transform(booked)).select(
        "visit_id", F.col("_p").alias("no_show_probability"))
    return ModelRun(scores, metrics, model)


# ------------------------------------------------------------------- invoices


def invoice_features(db: Db) -> DataFrame:
    """Current invoice rows with features known at issue: amount, department, visit type,
    procedures performed, coverage in force at the visit, and days from visit to issue."""
    cur = current_invoices(db, "invoice_status")
    visit = (db["clinical_visit"].groupBy("visit_id")
             .agg(F.min(F.struct("visit_start", "patient_id", "department_id", "visit_type")).alias("_v"))
             .select("visit_id", "_v.*"))
    procs = db["visit_procedure"].groupBy("visit_id").agg(F.count(F.lit(1)).cast("double").alias("procedures"))
    cov = db["insurance_coverage"].select(F.col("patient_id").alias("_cp"), "start_date", "end_date")
    day = F.to_date("visit_start")
    covered = (visit.join(cov, (visit["patient_id"] == cov["_cp"]) & (cov["start_date"] <= day)
                          & (cov["end_date"].isNull() | (cov["end_date"] >= day)), "left_semi")
               .select("visit_id", F.lit(1.0).alias("covered")))
    f = (cur.join(visit, "visit_id", "left").join(procs, "visit_id", "left").join(covered, "visit_id", "left"))
    return f.select(
        "invoice_id", "issued_at", norm_text("invoice_status").alias("_status"), "paid_amount",
        F.log1p(F.greatest(F.col("total_amount").cast("double"), F.lit(0.0))).alias("log_total"),
        F.coalesce(F.col("department_id").cast("string"), F.lit("?")).alias("department"),
        F.coalesce(norm_text("visit_type"), F.lit("?")).alias("visit_type"),
        F.coalesce("procedures", F.lit(0.0)).alias("procedures"),
        F.coalesce("covered", F.lit(0.0)).alias("covered"),
        F.coalesce(days_between("visit_start", "issued_at"), F.lit(0.0)).alias("days_to_issue"),
        F.month("issued_at").cast("double").alias("issue_month"))


def unpaid_invoice_model(db: Db, cutoff=NO_SHOW_CUTOFF, model_dir: str | None = None) -> ModelRun:
    """Train on settled invoices issued before ``cutoff`` (1: still OPEN and unpaid, 0: PAID),
    evaluate on later settled ones, and score open invoices issued from ``cutoff`` on.
    Payment fields and status are labels only, never features."""
    f = cut_lineage(invoice_features(db))  # read by the fits, the holdout and the scoring
    label = (F.when((F.col("_status") == "OPEN") & (F.col("paid_amount") == 0), 1.0)
             .when(F.col("_status") == "PAID", 0.0))
    labelled = f.withColumn("label", label).where(F.col("label").isNotNull())
    cut = ntz_literal(_cutoff(cutoff))
    train = labelled.where(F.col("issued_at") < cut)
    holdout = labelled.where(F.col("issued_at") >= cut)
    pipe = _pipeline(["department", "visit_type"],
                     ["log_total", "procedures", "covered", "days_to_issue", "issue_month"])
    model = pipe.fit(train)
    metrics = _holdout_metrics(model, holdout)
    _save(f.sparkSession, model, metrics, model_dir)
    open_now = f.where((F.col("issued_at") >= cut) & (F.col("_status") == "OPEN"))
    scores = _positive_probability(model.transform(open_now)).select(
        "invoice_id", F.col("_p").alias("unpaid_probability"))
    return ModelRun(scores, metrics, model)


# ------------------------------------------------------------------- clusters


def utilization_features(db: Db) -> DataFrame:
    """Per patient with a visit: distinct visits and procedure rows of those visits, each
    standardised to mean 0 and population standard deviation 1 over patients."""
    v = db["clinical_visit"].select("patient_id", "visit_id").where(F.col("patient_id").isNotNull())
    visits = v.groupBy("patient_id").agg(F.count_distinct("visit_id").cast("double").alias("visits"))
    pv = v.where(F.col("visit_id").isNotNull()).distinct()
    procs = (pv.join(db["visit_procedure"].groupBy("visit_id").agg(F.count(F.lit(1)).alias("_n")), "visit_id")
             .groupBy("patient_id").agg(F.sum("_n").cast("double").alias("procedures")))
    raw = visits.join(procs, "patient_id", "left").fillna(0.0, ["procedures"])
    stats = raw.select(F.struct(F.avg("visits").alias("mv"), F.stddev_pop("visits").alias("sv"),
                                F.avg("procedures").alias("mp"), F.stddev_pop("procedures").alias("sp")))
    st = stats.scalar()  # one global aggregate, evaluated once

    def z(c, m, s):
        return F.when(st[s] > 0, (F.col(c) - st[m]) / st[s]).otherwise(F.lit(0.0))

    return raw.select("patient_id", z("visits", "mv", "sv").alias("x"), z("procedures", "mp", "sp").alias("y"))


def _nearest(centers: list[tuple[float, float]]):
    """Index of the nearest centre; a patient stays in its cluster unless another centre is
    strictly nearer, so ties never make assignments oscillate."""
    d = [(F.col("x") - cx) ** 2 + (F.col("y") - cy) ** 2 for cx, cy in centers]
    best = F.lit(0)
    best_d = d[0]
    for i in range(1, len(d)):
        best = F.when(d[i] < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d[i])
    own_d = F.element_at(F.array(*d), F.col("cluster") + 1)
    return F.when(own_d <= best_d, F.col("cluster")).otherwise(best)


def utilization_clusters(db: Db, k: int = 4, seed: int = 7) -> DataFrame:
    """(patient_id, cluster): k-means seeded by Spark ML, then Lloyd rounds until no patient
    moves, so each patient is no farther from its own cluster mean than from any other.

    Patients of equal intensity always share a cluster, so the rounds move distinct pairs of features that weigh as
    many patients as have them. A cluster that loses its last patients restarts at the point farthest
    from its own mean. With fewer distinct pairs than ``k`` each is a cluster.
    """
    patients = written(utilization_features(db), "utilization")
    points = written(patients.groupBy("x", "y").agg(F.count(F.lit(1)).cast("double").alias("n")), "utilization-points")
    k = min(k, points.count())
    if k < 2:
        return patients.select("patient_id", F.lit(0).alias("cluster"))
    vec = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(points)
    km = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", weightCol="n", maxIter=50).fit(vec)
    assigned = written(km.transform(vec).select("x", "y", "n", F.col("cluster").cast("int")), "clusters")
    moving = True
    while moving:
        mean = [(F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(f"c{c}") for c in "xy"]
        found = {r["cluster"]: (r["cx"], r["cy"]) for r in assigned.groupBy("cluster").agg(*mean).collect()}
        for empty in sorted(set(range(k)) - set(found)):
            away = functools.reduce(lambda a, b: F.when(F.col("cluster") == b[0], (F.col("x") - b[1][0]) ** 2
                                                        + (F.col("y") - b[1][1]) ** 2).otherwise(a), found.items(), F.lit(0.0))
            taken = [(F.col("x") == x) & (F.col("y") == y) for x, y in found.values()]
            far = assigned.where(~functools.reduce(lambda a, b: a | b, taken)).orderBy(away.desc(), "x", "y").first()
            found[empty] = (far["x"], far["y"])
        moved = written(assigned.withColumn("next", _nearest([found[i] for i in range(k)]).cast("int")), "clusters")
        moving = not moved.where("next <> cluster").isEmpty()
        assigned = moved.select("x", "y", "n", F.col("next").alias("cluster"))
    return patients.join(assigned, ["x", "y"]).select("patient_id", "cluster")
