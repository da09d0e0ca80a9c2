"""Visits for outside researchers, with nothing in them that identifies a patient.

Patients appear under codes: SHA-256 over a random secret and the patient's id. The secret lies in a folder of its own,
which is never shared with the extract. Extracts made with the same secret use the same codes.
"""

from __future__ import annotations

import secrets
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsebook.functions import age_in_years, cast_to, strict_iso_date

OLDEST = 90


def stored_secret(spark: SparkSession, folder: str) -> DataFrame:
    """The secret kept in ``folder``, as one row; drawn and stored there if the folder does not exist."""
    drawn = spark.createDataFrame([(secrets.token_hex(32),)], "secret string")
    drawn.coalesce(1).write.mode("ignore").parquet(folder)
    return spark.read.schema("secret string").parquet(folder)


def _agreed(value: Column) -> Column:
    """The value that all rows with one give, or NULL if they differ."""
    return F.when(F.min(value) == F.max(value), F.min(value))


def research_extract(db: Mapping[str, DataFrame], secret: DataFrame) -> DataFrame:
    """Coded patient, days since the patient's first visit, age, sex and diagnosis codes of every visit.

    Ages above 90 read 90, since so few people reach them. Age and sex are NULL where the patient's rows give no valid
    value or contradict each other, and age is NULL for visits before birth.
    """
    sex = F.upper("sex")
    people = db["patient"].where("patient_id IS NOT NULL").groupBy("patient_id").agg(
        _agreed(strict_iso_date("date_of_birth")).alias("birth"),
        _agreed(F.when(sex.isin("M", "F", "O"), sex)).alias("sex"))
    visits = db["clinical_visit"].select("visit_id", "patient_id", "visit_start").distinct()
    first = visits.groupBy("patient_id").agg(F.to_date(F.min("visit_start")).alias("first_day"))
    codes = (db["visit_diagnosis"].select("visit_id", "diagnosis_id").distinct()
             .join(db["diagnosis"].select("diagnosis_id", F.upper("icd10_code").alias("code")), "diagnosis_id")
             .groupBy("visit_id").agg(F.array_sort(F.collect_set("code")).alias("icd10_codes")))
    on = F.to_date("visit_start")
    age = F.when(on >= F.col("birth"), F.least(age_in_years("birth", on), F.lit(OLDEST)))
    # The secret is read while the query runs, so that no plan or log shows it.
    code = F.sha2(F.concat_ws(":", secret.select("secret").scalar(), F.col("patient_id").cast("string")), 256)
    out = (visits.join(people.join(first, "patient_id"), "patient_id").join(codes, "visit_id", "left")
           .select(code.alias("patient_code"), F.date_diff(on, "first_day").alias("day"), age.alias("age"), "sex",
                   F.coalesce("icd10_codes", F.array().cast("array<string>")).alias("icd10_codes")))
    return cast_to(out, "patient_code string, day int, age int, sex string, icd10_codes array<string>")
