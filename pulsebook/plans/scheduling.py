"""Clashes in the schedule: visits booked at a time when their provider is booked for another visit."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsebook.functions import cast_to, norm_text


def _hour(at: str | Column) -> Column:
    """Whole hours of wall-clock time since 1970."""
    return F.unix_date(F.to_date(at)) * 24 + F.hour(at)


def provider_double_bookings(db: Mapping[str, DataFrame]) -> DataFrame:
    """Each scheduled slot that overlaps a slot of another visit of its provider, with the number of such visits.

    Cancelled visits and schedules that are half filled or do not end after they start take no time. Slots meet within one
    provider and hour, and a pair counts in the hour in which the later of the two starts, so it is seen once.
    """
    slots = (db["clinical_visit"]
             .where("scheduled_end > scheduled_start")
             .where(F.coalesce(norm_text("visit_status") != "CANCELLED", F.lit(True)))
             .select("provider_id", "visit_id", "scheduled_start", "scheduled_end").distinct())
    hours = slots.withColumn("hour", F.explode(F.sequence(_hour("scheduled_start"), _hour("scheduled_end"))))
    other = hours.select("provider_id", "hour", F.col("visit_id").alias("other_visit"),
                         F.col("scheduled_start").alias("other_start"), F.col("scheduled_end").alias("other_end"))
    clashes = (hours.join(other, ["provider_id", "hour"])
               .where("visit_id <> other_visit AND scheduled_start < other_end AND other_start < scheduled_end")
               .where(F.col("hour") == _hour(F.greatest("scheduled_start", "other_start"))))
    out = (clashes.groupBy("provider_id", "visit_id", "scheduled_start", "scheduled_end")
           .agg(F.count_distinct("other_visit").alias("conflicts")))
    return cast_to(out, "provider_id bigint, visit_id bigint, scheduled_start timestamp_ntz, "
                        "scheduled_end timestamp_ntz, conflicts bigint")
