"""Referential actions: deletes that restrict, cascade or clear references, and key changes
carried into every referencing table.

Parquet tables take no ``DELETE`` or ``UPDATE``, so each action takes a ``DataFrame`` of
keys, computes the new version of every affected table with joins against those keys, and
writes what changed to a **new folder** (never over the version being read). Of tables stored in
parts (:mod:`pulsebook.sources.parted`) only the parts that hold a requested key are written anew;
other tables are written whole. The request is checked in full before anything is written: a
restrict violation or a clashing key mapping changes nothing.

Key sets are joined, never collected: adaptive execution broadcasts them when they are small
and shuffles both sides when they are not.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsebook.operators.suspects import with_suspicion
from pulsebook.schema import children_of, spec
from pulsebook.session import written
from pulsebook.sources.parted import PartedTables
from pulsebook.sources.tables import new_version_dir

Db = Mapping[str, DataFrame]


class RestrictViolation(RuntimeError):
    """A delete request names keys that restrict references still point at."""


class KeyClash(RuntimeError):
    """A key mapping would give two rows the same key."""


@dataclass
class ActionResult:
    tables: dict[str, DataFrame]  # new versions of the changed tables, read back
    summary: DataFrame


def _key_col(table: str) -> str:
    pk = spec(table).primary_key
    if len(pk) != 1:
        raise ValueError(f"{table} has a composite key; referential actions need a single key")
    return pk[0]


def _requested(keys: DataFrame, name: str) -> DataFrame:
    col = keys.columns[0]
    return keys.select(F.col(col).alias(name)).where(F.col(name).isNotNull()).distinct()


def blocked_deletes(db: Db, table: str, keys: DataFrame) -> DataFrame:
    """Requested keys of ``table`` still referenced over a restrict reference.

    One row per (key, child_table) with child_rows, the referencing rows, repeats counted.
    Any row means the whole delete must fail.
    """
    key = _key_col(table)
    req = _requested(keys, key)
    parts = []
    for child, ref in children_of(table):
        if ref.on_delete != "restrict" or child not in set(db):
            continue
        refs = (db[child].select(F.col(ref.column).alias(key))
                .join(req, key, "left_semi")
                .groupBy(key).agg(F.count(F.lit(1)).alias("child_rows"))
                .select(key, F.lit(child).alias("child_table"), "child_rows"))
        parts.append(refs)
    if not parts:
        return req.select(key, F.lit(None).cast("string").alias("child_table"),
                          F.lit(0).cast("long").alias("child_rows")).where(F.lit(False))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _write_version(df: DataFrame, table: str, root: str) -> DataFrame:
    path = new_version_dir(root, table)
    cols = spec(table).column_names
    df.select(*cols).write.parquet(path)
    return df.sparkSession.read.schema(spec(table).schema).parquet(path)


def _changed(db: Db, table: str, column: str, keys: DataFrame, change: Callable[[DataFrame], DataFrame],
             root: str | None) -> tuple[DataFrame, int]:
    """(new version of a table, rows it lost). ``keys`` are the values of ``column`` whose rows change."""
    if isinstance(db, PartedTables):
        before, after = db.rewrite(table, column, keys, change)
        return db[table], before - after
    new = _write_version(change(db[table]), table, root)
    return new, db[table].count() - new.count()


def delete(db: Db, table: str, keys: DataFrame, root: str | None = None) -> ActionResult:
    """Delete the rows of ``table`` whose key is requested, with the declared actions.

    Restrict references are checked first and any hit raises :class:`RestrictViolation`
    before anything is written. Cascade children lose their referencing rows and set-null
    children keep their rows with the reference cleared; nothing cascades deeper. Parted tables
    change in place, others are written as new versions under ``root``. The summary has one row
    per touched table: table_name, rows_removed (for set null: references cleared), rows_left.
    """
    spark = db[table].sparkSession
    key = _key_col(table)
    req = _requested(keys, key)
    if not blocked_deletes(db, table, req).isEmpty():
        raise RestrictViolation(f"delete from {table} is blocked by restrict references")
    req = written(req, "delete-request")  # the request may read tables that are about to change
    names = set(db)
    new: dict[str, DataFrame] = {}
    rows = []
    for child, ref in children_of(table):
        if child not in names:
            continue
        hits = req.withColumnRenamed(key, ref.column)
        if ref.on_delete == "cascade":
            new[child], lost = _changed(db, child, ref.column, hits, lambda c, h=hits, r=ref: c.join(h, r.column, "left_anti"), root)
        elif ref.on_delete == "set_null":
            lost = db[child].select(ref.column).join(hits, ref.column, "left_semi").count()
            new[child], _ = _changed(db, child, ref.column, hits, lambda c, h=hits, r=ref: _cleared(c, r.column, h), root)
        else:  # restrict children are checked, never changed
            lost = 0
        rows.append((child, lost, new.get(child, db[child]).count()))
    # Children go first, so that a delete which stops in between can simply run again.
    new[table], lost = _changed(db, table, key, req, lambda rows: rows.join(req, key, "left_anti"), root)
    summary = spark.createDataFrame([(table, lost, new[table].count()), *rows],
                                    "table_name string, rows_removed bigint, rows_left bigint")
    return ActionResult(new, summary)


def _cleared(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    hit = keys.select(F.col(column).alias("_hit"))
    return (rows.join(hit, rows[column] == hit["_hit"], "left")
            .withColumn(column, F.when(F.col("_hit").isNull(), F.col(column))).drop("_hit"))


def rekey(db: Db, table: str, mapping: DataFrame, root: str | None = None) -> ActionResult:
    """Change keys of ``table`` by ``mapping`` (old, new) and carry them into every table that
    references them.

    The mapping is rejected as a whole, raising :class:`KeyClash` before anything is written,
    when a new key equals a current key that is not itself remapped, when two old keys map
    to one new key, or when one old key maps to two new ones. Summary: one row per table, table_name and rows_changed.
    """
    spark = db[table].sparkSession
    key = _key_col(table)
    old_c, new_c = mapping.columns[:2]
    m = written(mapping.select(F.col(old_c).alias("_old"), F.col(new_c).alias("_new"))
                .where(F.col("_old").isNotNull()).distinct(), "key-mapping")
    shared = m.groupBy("_new").agg(F.count_distinct("_old").alias("_n")).where("_n > 1")
    split = m.groupBy("_old").agg(F.count_distinct("_new").alias("_n")).where("_n > 1")
    current = db[table].select(F.col(key).alias("_new")).where(F.col("_new").isNotNull()).distinct()
    onto_kept = (current.join(m.select("_new"), "_new", "left_semi")
                 .join(m.select(F.col("_old").alias("_new")), "_new", "left_anti"))
    if not shared.isEmpty() or not split.isEmpty() or not onto_kept.isEmpty():
        raise KeyClash(f"key mapping for {table} would merge or split keys")
    new: dict[str, DataFrame] = {}
    rows = []
    for name, column in [(table, key)] + [(child, ref.column) for child, ref in children_of(table) if child in set(db)]:
        keys = m.withColumnRenamed("_old", column)
        rows.append((name, db[name].select(column).join(keys, column, "left_semi").count()))

        def carried(df: DataFrame, column: str = column) -> DataFrame:
            # Rows that surely keep their key are not moved to be compared with the mapping.
            marked = with_suspicion(df, [([df[column].cast("string")], m.select(F.col("_old").cast("string")))])
            rest, some = marked.where("NOT _suspect").drop("_suspect"), marked.where("_suspect").drop("_suspect")
            return rest.unionByName(some.join(m, some[column] == m["_old"], "left").withColumn(
                column, F.coalesce("_new", column).cast(df.schema[column].dataType)).drop("_old", "_new"))

        new[name], _ = _changed(db, name, column, keys, carried, root)
    summary = spark.createDataFrame(rows, "table_name string, rows_changed bigint")
    return ActionResult(new, summary)
