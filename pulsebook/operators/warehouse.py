"""Loading all clinic tables row by row: sound rows are stored, the others set aside with what is wrong with them.

A table's folder holds all rows that count, parted by ``outcome``: *stored* rows break no rule and refer only to stored rows of
other tables, *broken* rows break a rule of their own, and *orphaned* rows refer to a row that is not stored. Parents are
loaded before their children, so the stored tables together break no declared rule.

Only rows that may repeat, share a value or lack a parent are moved between tasks; all others are stored from where they are read.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsebook.operators.load import typed_for_storage
from pulsebook.operators.validate import ALL_FAMILIES, ROW_FAMILIES, flag_rules, parted_by_suspicion
from pulsebook.schema import TABLE_NAMES, Reference, spec

Db = Mapping[str, DataFrame]

#: Parents come before their children.
LOAD_ORDER = ("department", "provider", "insurance_plan", "staff_assignment",
              *(t for t in TABLE_NAMES if t not in ("department", "provider")))
#: References to tables outside the clinic's own twelve.
PLAN_REFERENCES = {"insurance_coverage": (Reference("plan_id", "insurance_plan", "plan_id"),)}


def counted_rows(rows: DataFrame, table: str) -> DataFrame:
    """The rows that count: one of each exact repeat, and of an invoice sent again only the version with most paid, latest paid."""
    rows = rows.distinct()
    if table != "invoice":
        return rows
    latest = (rows.groupBy(F.col("invoice_id").alias("_id")).agg(F.max(F.struct("paid_amount", "paid_at")).alias("_latest")))
    return rows.join(latest, rows["invoice_id"].eqNullSafe(latest["_id"]) & F.struct("paid_amount", "paid_at").eqNullSafe(F.col("_latest")),
                     "left_semi")


def stored_rows(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The sound rows of a loaded table under its declared columns; birth dates are dates."""
    kind = lambda c: "date" if c.name == "date_of_birth" else c.dtype.simpleString()
    columns = ", ".join(f"{c.name} {kind(c)}" for c in spec(table).columns)
    return (spark.read.schema(f"{columns}, outcome string").parquet(f"{folder}/{table}")
            .where("outcome = 'stored'").select(spec(table).column_names))


def load_clean_tables(spark: SparkSession, db: Db, folder: str) -> DataFrame:
    """Load every table into ``folder`` and count each outcome: table_name, rows_received, broken_rows, orphaned_rows, stored_rows.

    Columns ``broken_rules`` and ``missing_references`` tell what is wrong with rows that are not stored; patients keep their
    birth date as delivered in ``date_of_birth_text``.
    """
    for table in LOAD_ORDER:
        parents = [(ref.column, stored_rows(spark, folder, ref.parent).select(ref.parent_column))
                   for ref in (*spec(table).references, *PLAN_REFERENCES.get(table, ()))]
        # Repeats share their key, so all of them are suspect.
        sound, suspect = parted_by_suspicion(db[table], table, parents)
        flagged = flag_rules({table: counted_rows(suspect, table)}, table, ALL_FAMILIES - {"foreign_key"})
        missing = []
        for number, (column, keys) in enumerate(parents):
            # Parents hold a key once, so this join adds no rows.
            parent = keys.toDF(f"_parent{number}")
            flagged = flagged.join(parent, flagged[column] == parent[f"_parent{number}"], "left")
            missing.append(F.when(F.col(column).isNotNull() & F.col(f"_parent{number}").isNull(), F.lit(column)))
        none = F.array().cast("array<string>")
        flagged = flagged.select(*db[table].columns, "_broken", (F.array_compact(F.array(*missing)) if missing else none).alias("missing_references"))
        flagged = flagged.unionByName(flag_rules({table: sound}, table, ROW_FAMILIES).drop("_row_key").withColumn("missing_references", none))
        outcome = F.when(F.size("_broken") > 0, "broken").when(F.size("missing_references") > 0, "orphaned").otherwise("stored")
        text = [F.col("date_of_birth").alias("date_of_birth_text")] if table == "patient" else []
        checked = flagged.select("*", *text).withColumn("outcome", outcome)
        typed = typed_for_storage(checked, table, [F.col("_broken").alias("broken_rules"), "missing_references",
                                                   *(["date_of_birth_text"] if text else []), "outcome"])
        typed.write.partitionBy("outcome").parquet(f"{folder}/{table}")
    received = reduce(DataFrame.unionAll, [db[t].select(F.lit(t).alias("table_name"), F.lit("received").alias("outcome")) for t in LOAD_ORDER])
    loaded = reduce(DataFrame.unionAll, [spark.read.schema("outcome string").parquet(f"{folder}/{t}").select(F.lit(t), "outcome") for t in LOAD_ORDER])
    outcomes = ["received", "broken", "orphaned", "stored"]
    return (received.unionAll(loaded).groupBy("table_name").pivot("outcome", outcomes).count().na.fill(0)
            .toDF("table_name", *(f"{'rows_received' if o == 'received' else o + '_rows'}" for o in outcomes)))
