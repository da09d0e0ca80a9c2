"""Patient identity: registrations that look like one person, and transitive clusters.

Candidates share a match key: first and last name lower-cased and trimmed, plus the birth
date text. Clusters link registrations that share a phone, an e-mail address (lower-cased,
trimmed) or a match key, through chains of any length.

Each contact token links its registrations to the smallest id among them, so a token shared by a
huge number of rows gives one link a row; clusters are the connected components of those links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsebook.functions import strict_iso_date
from pulsebook.operators.components import connected_components
from pulsebook.session import written


def match_key(first: str = "first_name", last: str = "last_name", birth: str = "date_of_birth") -> Column:
    """Names lower-cased with surrounding spaces removed, plus birth-date text, as one text
    value; NULL if any part is NULL."""
    present = F.col(first).isNotNull() & F.col(last).isNotNull() & F.col(birth).isNotNull()
    parts = F.array(F.lower(F.trim(F.col(first))), F.lower(F.trim(F.col(last))), F.col(birth))
    return F.when(present, F.to_json(parts))


def duplicate_candidates(patient: DataFrame) -> DataFrame:
    """(patient_id, candidate_group, group_size) for every id in a match-key group holding at
    least two distinct ids; candidate_group is the group's smallest id."""
    keyed = (patient.select("patient_id", match_key().alias("_key"))
             .where(F.col("_key").isNotNull() & F.col("patient_id").isNotNull()).distinct())
    groups = (keyed.groupBy("_key")
              .agg(F.min("patient_id").alias("candidate_group"),
                   F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") >= 2))
    return (keyed.join(groups, "_key")
            .select("patient_id", "candidate_group", "group_size").distinct())


def _tokens(patient: DataFrame) -> DataFrame:
    """(patient_id, token) for every linking detail a registration holds."""
    phone = F.when(F.col("phone").isNotNull(), F.concat(F.lit("p:"), F.col("phone")))
    email = F.when(F.col("email").isNotNull(), F.concat(F.lit("e:"), F.lower(F.trim(F.col("email")))))
    key = F.when(match_key().isNotNull(), F.concat(F.lit("k:"), match_key()))
    t = patient.select("patient_id", F.explode(F.array(phone, email, key)).alias("token"))
    return t.where(F.col("token").isNotNull() & F.col("patient_id").isNotNull()).distinct()


def identity_clusters(patient: DataFrame) -> DataFrame:
    """(patient_id, cluster_id): cluster_id is the smallest id connected to the registration."""
    ids = patient.select("patient_id").where(F.col("patient_id").isNotNull()).distinct()
    linked = _connected(_tokens(patient))
    return (ids.join(linked.hint("merge"), "patient_id", "left")
            .select("patient_id", F.coalesce("component", "patient_id").alias("cluster_id")))


def _connected(tokens: DataFrame) -> DataFrame:
    """(patient_id, component) of all ids that share a token with another, directly or through others."""
    tokens = written(tokens, "identity-tokens")
    first = tokens.groupBy("token").agg(F.min("patient_id").alias("first_id"))
    links = (tokens.join(first.hint("merge"), "token").where("patient_id <> first_id")
             .select(F.col("patient_id").alias("a"), F.col("first_id").alias("b")))
    return connected_components(links).withColumnRenamed("node", "patient_id")


def merge_duplicates(patient: DataFrame, visits: DataFrame, coverage: DataFrame, folder: str) -> DataFrame:
    """Merge registrations of one person into the smallest id, and return what moved from each retired id.

    Equal names (case and outer spaces aside) with the same real birth date make one person, through chains too.
    Written under ``folder``: ``patient`` without retired ids, ``clinical_visit`` and ``insurance_coverage`` under the
    surviving ids, and ``merged_ids``, the map from retired to surviving ids.
    """
    spark = patient.sparkSession
    named = "trim(first_name) <> '' AND trim(last_name) <> ''"
    same_person = (patient.where(named).where(strict_iso_date("date_of_birth").isNotNull() & F.col("patient_id").isNotNull())
                   .select("patient_id", match_key().alias("token")).distinct())
    retired = (_connected(same_person).where("component < patient_id")
               .select("patient_id", F.col("component").alias("surviving_id")))
    retired.write.parquet(f"{folder}/merged_ids")
    retired = spark.read.schema(retired.schema).parquet(f"{folder}/merged_ids")
    patient.join(retired, "patient_id", "left_anti").select(patient.columns).write.parquet(f"{folder}/patient")
    out = retired
    for name, rows, count in (("clinical_visit", visits, "visits_moved"), ("insurance_coverage", coverage, "coverage_moved")):
        moved = rows.join(retired, "patient_id", "left").withColumn("patient_id", F.coalesce("surviving_id", "patient_id"))
        moved.select(rows.columns).write.parquet(f"{folder}/{name}")
        counts = rows.join(retired, "patient_id", "left_semi").groupBy("patient_id").agg(F.count(F.lit(1)).alias(count))
        out = out.join(counts, "patient_id", "left").withColumn(count, F.coalesce(count, F.lit(0)))
    return out
