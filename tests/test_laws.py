"""Queries without a single right answer, checked against brute force or their stated laws."""

import math
import os
import shutil
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pulsebook import jobs
from pulsebook.operators import identity, models, quantiles, sampling
from pulsebook.sources.tables import load_db
from pulsebook.streaming import streams
from tests.compare import duck_connect


def _union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    holders = defaultdict(set)
    for pid, first, last, dob, phone, email in rows:
        if pid is None:
            continue
        find(pid)
        if phone is not None:
            holders[("p", phone)].add(pid)
        if email is not None:
            holders[("e", email.strip(" ").lower())].add(pid)
        if first is not None and last is not None and dob is not None:
            holders[("k", first.strip(" ").lower(), last.strip(" ").lower(), dob)].add(pid)
    for ids in holders.values():
        ids = sorted(ids)
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for pid in list(parent):
        members[find(pid)].append(pid)
    return {pid: min(group) for group in members.values() for pid in group}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, folder):
    from tests.conftest import data_root

    patient = load_db(spark, f"{data_root()}/{folder}")["patient"]
    rows = patient.select("patient_id", "first_name", "last_name", "date_of_birth", "phone", "email").collect()
    expected = _union_find_clusters([tuple(r) for r in rows])
    got = {r.patient_id: r.cluster_id for r in identity.identity_clusters(patient).collect()}
    assert got == expected
    assert any(k != v for k, v in got.items())


def test_approx_distinct_patients_bounds(spark, sf001):
    db = load_db(spark, sf001)
    approx = {r.diagnosis_id: r.approx_patients for r in
              quantiles.approx_distinct_patients_by_diagnosis(db).collect()}
    exact = dict(duck_connect(sf001).execute(
        "SELECT vd.diagnosis_id, count(DISTINCT v.patient_id) FROM visit_diagnosis vd "
        "JOIN clinical_visit v ON v.visit_id = vd.visit_id GROUP BY 1").fetchall())
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        if n < 100:
            assert approx[k] == n
        else:
            assert abs(approx[k] - n) <= 0.05 * n


def test_approx_quantile_rank_bounds(spark, sf001):
    db = load_db(spark, sf001)
    lengths = defaultdict(list)
    for r in quantiles.visit_lengths(db["clinical_visit"]).collect():
        lengths[r.visit_type].append(r.minutes)
    for r in quantiles.approx_visit_length_quantiles(db).collect():
        vals = sorted(lengths[r.visit_type])
        n = len(vals)
        assert r.visits == n
        for p, q in ((0.5, r.q50_minutes), (0.9, r.q90_minutes), (0.99, r.q99_minutes)):
            target = math.ceil(p * n)
            lo = vals.index(q) + 1
            hi = n - vals[::-1].index(q)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_frequent_procedures_bounds(spark, sf001):
    db = load_db(spark, sf001)
    got = {(r.perform_month, r.procedure_id): r.estimated_rows for r in quantiles.frequent_procedures(db).collect()}
    counts = duck_connect(sf001).execute(
        "SELECT strftime(performed_at, '%Y-%m'), procedure_id, count(*), "
        "sum(count(*)) OVER (PARTITION BY strftime(performed_at, '%Y-%m')) FROM visit_procedure GROUP BY 1, 2"
    ).fetchall()
    for month, proc, n, total in counts:
        share = n / total
        if share >= 0.05:
            assert abs(got[(month, proc)] - n) <= 0.01 * total
        if share < 0.04:
            assert (month, proc) not in got


def test_audit_sample_is_reproducible_and_sized(spark, sf001):
    db = load_db(spark, sf001)
    a = sampling.invoice_audit_sample(db, 0.01, 7)
    b = sampling.invoice_audit_sample(db, 0.01, 7)
    assert sorted(a.collect()) == sorted(b.collect())
    big = sampling.invoice_audit_sample(db, 0.2, 7).groupBy("department_id").count().collect()
    per_dept = dict(duck_connect(sf001).execute(
        "WITH i AS (SELECT DISTINCT invoice_id, visit_id FROM invoice), "
        "d AS (SELECT i.invoice_id, min(v.department_id) AS dep FROM i LEFT JOIN clinical_visit v "
        "ON v.visit_id = i.visit_id GROUP BY 1) SELECT dep, count(*) FROM d GROUP BY 1").fetchall())
    for r in big:
        n = per_dept[r.department_id]
        assert abs(r["count"] - 0.2 * n) <= 4 * math.sqrt(0.2 * n) + 1


def test_clusters_are_stable_and_non_empty(spark, sf001):
    db = load_db(spark, sf001)
    pts = {r.patient_id: (r.x, r.y) for r in models.utilization_features(db).collect()}
    got = {r.patient_id: r.cluster for r in models.utilization_clusters(db).collect()}
    assert got.keys() == pts.keys() and set(got.values()) == {0, 1, 2, 3}
    sums = defaultdict(lambda: [0.0, 0.0, 0])
    for pid, c in got.items():
        s = sums[c]
        s[0] += pts[pid][0]
        s[1] += pts[pid][1]
        s[2] += 1
    means = {c: (s[0] / s[2], s[1] / s[2]) for c, s in sums.items()}
    for pid, c in got.items():
        x, y = pts[pid]
        own = (x - means[c][0]) ** 2 + (y - means[c][1]) ** 2
        assert all(own <= (x - m[0]) ** 2 + (y - m[1]) ** 2 + 1e-9 for m in means.values())


@pytest.mark.parametrize("job,column", [("no_show_model", "no_show_probability"),
                                        ("unpaid_invoice_model", "unpaid_probability")])
def test_model_scores_are_probabilities(spark, sf001, job, column):
    out = getattr(jobs, job)(spark, sf001)
    stats = out.agg(F.count("*").alias("n"), F.min(column).alias("lo"), F.max(column).alias("hi"),
                    F.count_distinct(out.columns[0]).alias("ids")).first()
    assert stats.n == stats.ids > 0 and 0 <= stats.lo <= stats.hi <= 1


def test_ingest_resumes_without_loss_or_repeats(spark, sf001):
    src = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="ingest-")
    visits = load_db(spark, sf001)["clinical_visit"]
    first, second = visits.where("visit_id % 2 = 0"), visits.where("visit_id % 2 = 1 OR visit_id IS NULL")
    first.write.parquet(f"{src}/part-a")
    args = ("clinical_visit", f"{work}/table", f"{work}/checkpoint")
    streams.ingest_files(spark, f"{src}/*", *args)
    streams.ingest_files(spark, f"{src}/*", *args)  # restart with nothing new
    second.write.parquet(f"{src}/part-b")
    stored = streams.ingest_files(spark, f"{src}/*", *args)
    assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, visits.collect()))
    shutil.rmtree(src)


def test_stream_dedup_across_batches(spark, sf001):
    src = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="dedup-")
    rows = load_db(spark, sf001)["visit_diagnosis"]
    rows.write.parquet(f"{src}/a")
    stream = streams.table_stream(spark, f"{src}/*", "visit_diagnosis")
    streams.dedup_stream(spark, stream, f"{work}/sink", f"{work}/cp")
    rows.limit(100).write.parquet(f"{src}/b")  # late repeats
    stream = streams.table_stream(spark, f"{src}/*", "visit_diagnosis")
    out = streams.dedup_stream(spark, stream, f"{work}/sink", f"{work}/cp")
    assert Counter(map(tuple, out.collect())) == Counter(map(tuple, rows.distinct().collect()))
    assert os.path.isdir(f"{work}/cp")


def test_identity_clusters_on_a_long_chain(spark):
    # Made-up registrations: registration i has one row with phone i and one with phone i + 1,
    # so 300 registrations form one chain; a separate pair shares an e-mail address.
    rows = []
    for i in range(1, 301):
        rows += [(i, f"First{i}", f"Last{i}", None, f"555-{i}", None),
                 (i, f"First{i}", f"Last{i}", None, f"555-{i + 1}", None)]
    rows += [(1001, "A", "B", None, None, "x@example.org"), (1002, "C", "D", None, None, " X@example.org ")]
    patient = spark.createDataFrame(rows, "patient_id long, first_name string, last_name string, "
                                          "date_of_birth string, phone string, email string")
    got = {r.patient_id: r.cluster_id for r in identity.identity_clusters(patient).collect()}
    assert got == _union_find_clusters(rows)
    assert {got[i] for i in range(1, 301)} == {1} and got[1002] == 1001


def test_saved_model_reloads_and_reproduces_scores(spark, sf001):
    from pyspark.ml import PipelineModel

    db = load_db(spark, sf001)
    model_dir = tempfile.mkdtemp(prefix="model-")
    run = models.unpaid_invoice_model(db, model_dir=model_dir)
    m = run.metrics
    assert m["holdout_rows"] > 0 and 0.0 <= m["auc"] <= 1.0 and math.isfinite(m["log_loss"])
    metrics = {r.metric: r.value for r in spark.read.json(f"{model_dir}/metrics").collect()}
    assert metrics["holdout_rows"] == m["holdout_rows"]
    reloaded = PipelineModel.load(f"{model_dir}/model")
    again = (reloaded.transform(models.invoice_features(db).where("_status = 'OPEN' AND issued_at >= '2025-07-01'"))
             .select("invoice_id", models.vector_to_array("probability")[1].alias("p")))
    ours = {r.invoice_id: r.unpaid_probability for r in run.scores.collect()}
    theirs = {r.invoice_id: r.p for r in again.collect()}
    assert ours.keys() == theirs.keys() and all(abs(ours[k] - theirs[k]) < 1e-12 for k in ours)


def test_streamed_billing_survives_restart_and_late_months(spark, sf001):
    from pulsebook.plans import reports

    db = load_db(spark, sf001)
    src = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="billing-")
    inv = db["invoice"]
    inv.where("issued_at >= '2024-06-01'").write.parquet(f"{src}/a")
    args = (db, f"{work}/sink", f"{work}/cp")
    streams.department_billing_stream(spark, streams.table_stream(spark, f"{src}/*", "invoice"), *args)
    inv.where("NOT (issued_at >= '2024-06-01') OR issued_at IS NULL").write.parquet(f"{src}/b")  # earlier months, late
    out = streams.department_billing_stream(spark, streams.table_stream(spark, f"{src}/*", "invoice"), *args)
    want = reports.department_monthly_billing(db)
    assert Counter(map(tuple, out.select(*want.columns).collect())) == Counter(map(tuple, want.collect()))
