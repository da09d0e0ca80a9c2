"""The bucketed sequence operations equal plain per-key windows."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from pulsebook.operators.sequences import next_row, previous_row, running_sum


def _rows():
    rnd = random.Random(5)
    rows = []
    for i in range(3000):
        key = 1 if i % 3 else rnd.choice([2, 3, None])  # key 1 is hot
        t = dt.datetime(2025, 1, 1) + dt.timedelta(hours=rnd.randrange(0, 24 * 40, 7))
        rows.append((key, i, t, rnd.choice([None, 1, 2, 3])))
    return rows


def test_matches_plain_windows(spark):
    df = spark.createDataFrame(_rows(), "k long, id long, t timestamp_ntz, v int")
    order = ["t", "id"]
    day = F.to_date("t")
    w = Window.partitionBy("k").orderBy("t", "id")
    plain = (df.withColumn("p", F.lag("v").over(w)).withColumn("n", F.lead("t").over(w))
             .withColumn("s", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    ours = previous_row(df, ["k"], order, day, ["v"], prefix="p_")
    ours = next_row(ours, ["k"], order, day, ["t"], prefix="n_")
    ours = running_sum(ours, ["k"], order, day, "v", "s")
    got = Counter(tuple(r) for r in ours.select("k", "id", "p_v", "n_t", "s").collect())
    want = Counter(tuple(r) for r in plain.select("k", "id", "p", "n", "s").collect())
    assert got == want


def test_care_episodes_short_and_long_gaps_agree_with_plain_windows(spark, sf001):
    from pulsebook.plans import analytics
    from pulsebook.sources.tables import load_db

    db = load_db(spark, sf001)
    v = db["clinical_visit"].select("patient_id", "visit_id", "visit_start").distinct()
    w = Window.partitionBy("patient_id").orderBy("visit_start")
    for gap in (90, 0.5):
        prev = F.lag("visit_start").over(w)
        gap_days = F.timestamp_diff("MICROSECOND", prev, F.col("visit_start")) / 86_400_000_000
        plain = (v.withColumn("_new", F.when(prev.isNull() | (gap_days > gap), 1).otherwise(0))
                 .withColumn("episode_no", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
                 .groupBy("patient_id", "episode_no")
                 .agg(F.min("visit_start"), F.max("visit_start"), F.count_distinct("visit_id")))
        got = analytics.care_episodes(db, gap_days=gap)
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, plain.collect()))


def test_rank_descending_matches_sql_rank(spark):
    from pulsebook.operators.sequences import rank_descending

    rnd = random.Random(11)
    rows = [(rnd.choice(["a", "b", None]), i, rnd.choice([None, 1.5, 2.0, 2.0, 7.25, 300.0, -4.0]))
            for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, id long, v double")
    w = Window.partitionBy("k").orderBy(F.desc_nulls_last("v"))
    plain = df.withColumn("r", F.rank().over(w))
    ours = rank_descending(df, ["k"], "v", bucket_width=1.0, out_col="r")
    assert Counter(map(tuple, ours.select("k", "id", "v", "r").collect())) == \
        Counter(map(tuple, plain.select("k", "id", "v", "r").collect()))
