"""Ordered per-key sequence operations (previous row, next row, running sum) that stay
balanced when one key holds a large share of all rows.

A plain ``Window.partitionBy(key).orderBy(...)`` sends all rows of a key to one task. Here
rows are windowed per (key, bucket) instead — the bucket being a coarse, order-preserving
function of the ordering, such as the day of a timestamp — and the buckets are then stitched
together by a second window that sees only one row per (key, bucket):

* previous row: inside a bucket it is the in-bucket lag; a bucket's first row takes the last
  row of the key's previous non-empty bucket;
* next row: symmetric, with the first row of the next non-empty bucket;
* running sum: the in-bucket running sum plus the total of the key's earlier buckets.

``order`` must be ascending and total within a key (add tie-breaking columns), and the
bucket must not decrease along it. NULLs sort first, matching how grouped ``max``/``min`` of
structs pick each bucket's last and first rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _windows(key: list[str], order: list[str]):
    ordered = [F.col(c).asc_nulls_first() for c in order]
    within = Window.partitionBy(*key, "_bucket").orderBy(*ordered)
    across = Window.partitionBy(*key).orderBy(F.col("_bucket").asc_nulls_first())
    return within, across


def _attach(rows: DataFrame, per_bucket: DataFrame, key: list[str]) -> DataFrame:
    """Left-join one-row-per-(key, bucket) values onto rows, NULL keys matching NULL keys."""
    renamed = per_bucket.select(*[F.col(k).alias(f"_k_{k}") for k in key], F.col("_bucket").alias("_k_bucket"),
                                *[c for c in per_bucket.columns if c not in key and c != "_bucket"])
    cond = rows["_bucket"].eqNullSafe(renamed["_k_bucket"])
    for k in key:
        cond = cond & rows[k].eqNullSafe(renamed[f"_k_{k}"])
    return rows.join(renamed, cond, "left").drop("_k_bucket", *[f"_k_{k}" for k in key])


def _boundary(staged: DataFrame, key: list[str], order: list[str], values: list[str], pick) -> DataFrame:
    """Per (key, bucket): the first (``pick=F.min``) or last (``F.max``) row's values."""
    row = F.struct(*[F.col(c) for c in order], *[F.col(v).alias(f"_v_{v}") for v in values])
    return staged.groupBy(*key, "_bucket").agg(pick(row).alias("_edge"))


def previous_row(df: DataFrame, key: list[str], order: list[str], bucket: Column,
                 values: list[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + v`` for each of ``values``: its value on the previous row of the same key
    in ``order``; NULL on the key's first row."""
    within, across = _windows(key, order)
    staged = df.withColumn("_bucket", bucket).withColumn("_pos", F.row_number().over(within))
    for v in values:
        staged = staged.withColumn(f"_in_{v}", F.lag(v).over(within))
    edges = _boundary(staged, key, order, values, F.max)
    carried = edges.select(*key, "_bucket", F.lag("_edge").over(across).alias("_carry"))
    out = _attach(staged, carried, key)
    for v in values:
        out = out.withColumn(prefix + v, F.when(F.col("_pos") == 1, F.col(f"_carry._v_{v}"))
                             .otherwise(F.col(f"_in_{v}")))
    return out.drop("_bucket", "_pos", "_carry", *[f"_in_{v}" for v in values])


def next_row(df: DataFrame, key: list[str], order: list[str], bucket: Column,
             values: list[str], prefix: str = "next_") -> DataFrame:
    """Add ``prefix + v`` for each of ``values``: its value on the next row of the same key in
    ``order``; NULL on the key's last row."""
    within, across = _windows(key, order)
    staged = (df.withColumn("_bucket", bucket)
              .withColumn("_last", F.row_number().over(within) == F.count(F.lit(1)).over(
                  Window.partitionBy(*key, "_bucket"))))
    for v in values:
        staged = staged.withColumn(f"_in_{v}", F.lead(v).over(within))
    edges = _boundary(staged, key, order, values, F.min)
    carried = edges.select(*key, "_bucket", F.lead("_edge").over(across).alias("_carry"))
    out = _attach(staged, carried, key)
    for v in values:
        out = out.withColumn(prefix + v, F.when(F.col("_last"), F.col(f"_carry._v_{v}"))
                             .otherwise(F.col(f"_in_{v}")))
    return out.drop("_bucket", "_last", "_carry", *[f"_in_{v}" for v in values])


def running_sum(df: DataFrame, key: list[str], order: list[str], bucket: Column,
                value: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the sum of ``value`` over the key's rows up to and including this one."""
    within, across = _windows(key, order)
    staged = (df.withColumn("_bucket", bucket)
              .withColumn("_local", F.sum(value).over(within.rowsBetween(Window.unboundedPreceding,
                                                                         Window.currentRow))))
    totals = staged.groupBy(*key, "_bucket").agg(F.sum(value).alias("_total"))
    offsets = totals.select(*key, "_bucket", F.sum("_total").over(
        across.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    out = _attach(staged, offsets, key)
    local, before = F.col("_local"), F.col("_before")
    total = F.when(local.isNull() & before.isNull(), F.lit(None)).otherwise(
        F.coalesce(local, F.lit(0)) + F.coalesce(before, F.lit(0)))
    return out.withColumn(out_col, total).drop("_bucket", "_local", "_before")


def rank_descending(df: DataFrame, key: list[str], value: str, bucket_width: float,
                    out_col: str = "rank") -> DataFrame:
    """Add ``out_col``: SQL ``RANK()`` of ``value`` descending within ``key`` — one plus the
    number of the key's rows with a strictly greater value, ties sharing a rank.

    Rows are counted per (key, value) first; a running count over the distinct values, in
    descending order and bucketed by ``bucket_width``, gives each value's rank, which is
    joined back. No task sees all rows of a key. NULL values rank after all others.
    """
    counts = (df.groupBy(*key, value).agg(F.count(F.lit(1)).alias("_c"))
              .withColumn("_desc", -F.col(value)))
    bucket = F.floor(F.col("_desc") / F.lit(bucket_width))
    ranked = running_sum(counts.where(F.col(value).isNotNull()), key, ["_desc"], bucket, "_c", "_through")
    ranked = ranked.select(*key, value, (F.col("_through") - F.col("_c") + 1).alias(out_col))
    non_null = df.groupBy(*key).agg(F.count(value).alias("_nn"))
    non_null = non_null.select(*[F.col(k).alias(f"_n_{k}") for k in key], "_nn")
    nulls = counts.where(F.col(value).isNull())
    on = F.lit(True)
    for k in key:
        on = on & nulls[k].eqNullSafe(non_null[f"_n_{k}"])
    with_null_rank = nulls.join(non_null, on).select(*key, value, (F.col("_nn") + 1).alias(out_col))
    ranks = ranked.unionByName(with_null_rank)
    cond = F.lit(True)
    renamed = ranks.select(*[F.col(k).alias(f"_k_{k}") for k in key], F.col(value).alias("_k_value"), out_col)
    for k in key:
        cond = cond & df[k].eqNullSafe(renamed[f"_k_{k}"])
    cond = cond & df[value].eqNullSafe(renamed["_k_value"])
    return (df.join(renamed, cond, "left")
            .drop("_k_value", *[f"_k_{k}" for k in key])
            .withColumn(out_col, F.col(out_col).cast("int")))
