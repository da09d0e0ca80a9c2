"""Rules over keys and references move only the rows that may break them."""

from pyspark.sql import functions as F

from pulsebook.operators import validate
from pulsebook.operators.suspects import missing_values, repeated_values, with_suspicion
from pulsebook.schema import TABLE_NAMES
from pulsebook.sources.tables import load_db
from tests.compare import assert_same, rows_of


def _moves_rows(df) -> bool:
    return "hashpartitioning" in df._jdf.queryExecution().executedPlan().toString()


def test_repeated_and_missing_values(spark):
    values = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,), (None,)], "x long")
    assert [r.x for r in repeated_values(values).collect()] == [1]
    assert [r.value for r in missing_values(values, spark.createDataFrame([(1,), (3,), (None,)], "y long")).collect()] == [2]


def test_rows_that_hold_a_found_value_are_suspect(spark):
    rows = spark.range(5000).select("id", (F.col("id") % 7).alias("other"))
    some = rows.where("id % 100 = 3")
    marked = with_suspicion(rows, [([rows["id"]], some.select("id")), ([rows["other"]], some.select("id").where("id = 3"))])
    assert marked.where("(id % 100 = 3 OR other = 3) AND NOT _suspect").isEmpty()
    assert marked.where("_suspect").count() < 1000


def test_sound_rows_are_judged_where_they_are_read(spark, odd):
    db = load_db(spark, odd)
    sound, suspect = validate.parted_by_suspicion(db["clinical_visit"], "clinical_visit", [
        ("patient_id", db["patient"].select("patient_id")), ("department_id", db["department"].select("department_id"))])
    assert not _moves_rows(sound) and sound.count() > suspect.count() > 0
    assert sound.count() + suspect.count() == db["clinical_visit"].count()


def test_all_rules_give_every_row_what_they_give_one_by_one(spark, odd):
    db = load_db(spark, odd)
    for table in TABLE_NAMES:
        judged = [rows_of(flagged.select("_row_key", F.concat_ws(",", "_broken"))) for flagged in (
            validate.flag_all_rules(db, table), validate.flag_rules(db, table))]
        assert_same(*judged, table)
