"""Reproducible random samples for audits.

Each key is kept independently with probability ``fraction`` by hashing it with a seed, so
the same seed always picks the same keys however the data is partitioned or re-run, and no
task needs to see more than its own rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Db = Mapping[str, DataFrame]

_HASH_SPAN = 1 << 30


def bernoulli_keep(key: str, fraction: float, seed: int) -> Column:
    """TRUE for about ``fraction`` of distinct keys, decided by a seeded 64-bit hash."""
    h = F.xxhash64(F.col(key), F.lit(seed))
    return F.pmod(h, F.lit(_HASH_SPAN)).cast("double") / float(_HASH_SPAN) < F.lit(fraction)


def invoice_audit_sample(db: Db, fraction: float = 0.01, seed: int = 20260101) -> DataFrame:
    """About ``fraction`` of invoice ids, each with the smallest department of its visits."""
    ids = (db["invoice"].select("invoice_id", "visit_id")
           .where(F.col("invoice_id").isNotNull() & bernoulli_keep("invoice_id", fraction, seed)))
    depts = db["clinical_visit"].select("visit_id", "department_id")
    return (ids.join(depts, "visit_id", "left").groupBy("invoice_id")
            .agg(F.min("department_id").alias("department_id")))
