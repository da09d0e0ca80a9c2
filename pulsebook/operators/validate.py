"""Bulk checks of the declared rules: required columns, widths, keys, unique columns,
references, enumerations, patterns, ranges, intervals, paired columns and payments.

The clinic's database would enforce these row by row on insert; here they run as DataFrame
jobs over whole tables. For each table, :func:`flag_rules` returns every row with
``_row_key`` (its declared key as text) and ``_broken`` (the sorted names of the rules it
breaks):

* all row-local rules of a table are evaluated in **one projection** — one scan, no shuffle;
* key and unique rules aggregate the compared values (a partial aggregate, so repeated rows
  collapse map-side and a hot key never lands whole in one task) and keep only values held
  by two or more rows; that duplicate set is joined back, and adaptive execution broadcasts
  it when it is small, which it is on healthy data;
* references are a left join to the parent's distinct keys; small parents are broadcast.

A rule fails only when its condition is FALSE; NULL passes (not-null rules aside). Key,
unique and enumeration comparisons ignore case but not spaces.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsebook.functions import row_key
from pulsebook.functions.columns import ISO_DATE_TEXT
from pulsebook.operators.suspects import missing_values, repeated_values, with_suspicion
from pulsebook.schema import DEPT_CODE_PREFIX, TABLE_NAMES, spec
from pulsebook.session import written

Db = Mapping[str, DataFrame]

ALL_FAMILIES = frozenset({"not_null", "length", "primary_key", "unique", "foreign_key", "domain",
                          "pattern", "range", "interval", "paired", "paid", "conform"})
ROW_FAMILIES = frozenset({"not_null", "length", "domain", "pattern", "range", "interval", "paired",
                          "paid", "conform"})

VIOLATION_SCHEMA = "table_name string, rule string, row_key string"


@dataclass(frozen=True)
class RowRule:
    """A rule decided by one row alone: ``broken`` is a SQL condition, TRUE exactly when the
    row breaks the rule. Rules are kept as SQL text so a table's whole rule set becomes a
    single expression."""

    table: str
    name: str
    family: str
    broken: str


def _fails(condition: str) -> str:
    """TRUE only when ``condition`` is FALSE (three-valued: NULL passes)."""
    return f"coalesce(NOT ({condition}), false)"


# The declared ck_* rules other than enumerations, per table: (rule, family, condition).
CHECK_RULES: dict[str, list[tuple[str, str, str]]] = {
    "department": [
        ("ck_dept_code", "pattern", _fails(f"startswith(lower(dept_code), '{DEPT_CODE_PREFIX.lower()}')")),
    ],
    "insurance_coverage": [
        ("ck_coverage_dates", "interval", _fails("end_date >= start_date")),
    ],
    "staff_assignment": [
        ("ck_staff_assignment_dates", "interval", _fails("end_date >= start_date")),
    ],
    "clinical_visit": [
        ("ck_visit_time", "interval", _fails("visit_end >= visit_start")),
        ("ck_scheduled_time", "paired",
         "NOT ((scheduled_start IS NULL AND scheduled_end IS NULL)"
         " OR coalesce(scheduled_end > scheduled_start, false))"),
    ],
    "visit_vitals": [
        ("ck_bp", "paired",
         "NOT (systolic_bp IS NULL AND diastolic_bp IS NULL) AND "
         + _fails("systolic_bp BETWEEN 60 AND 260 AND diastolic_bp BETWEEN 30 AND 160"
                  " AND systolic_bp > diastolic_bp")),
        ("ck_hr", "range", _fails("heart_rate_bpm BETWEEN 20 AND 250")),
    ],
    "procedure_master": [
        ("ck_proc_base_price", "range", _fails("base_price >= 0")),
    ],
    "visit_procedure": [
        ("ck_visit_proc_qty", "range", _fails("quantity > 0")),
        ("ck_visit_proc_price", "range", _fails("unit_price >= 0")),
    ],
    "invoice": [
        ("ck_invoice_total", "range", _fails("total_amount >= 0")),
        ("ck_invoice_paid", "paid", _fails("paid_amount >= 0 AND paid_amount <= total_amount")),
    ],
    "invoice_line": [
        ("ck_line_qty", "range", _fails("quantity > 0")),
        ("ck_line_price", "range", _fails("unit_price >= 0")),
    ],
}


def unique_keys(table: str) -> list[list[str]]:
    """The columns of each declared unique value of ``table``."""
    return [[u] if isinstance(u, str) else list(u) for u in spec(table).unique]


def _quote(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def row_rules(table: str, families: Iterable[str] = ALL_FAMILIES) -> list[RowRule]:
    """Every row-local rule of ``table`` in the requested families."""
    fam = set(families)
    s = spec(table)
    out: list[RowRule] = []
    if "not_null" in fam:
        out += [RowRule(table, f"not_null:{n}", "not_null", f"`{n}` IS NULL") for n in s.required]
    if "length" in fam:
        out += [RowRule(table, f"length:{n}", "length", f"coalesce(char_length(`{n}`) > {w}, false)")
                for n, w in s.widths.items()]
    if "domain" in fam:
        out += [RowRule(table, e.rule, "domain",
                        f"`{e.column}` IS NOT NULL AND upper(`{e.column}`) NOT IN ({_quote(e.values)})")
                for e in s.enums]
    if "conform" in fam and table == "patient":
        out.append(RowRule(table, "conform:date_of_birth", "conform",
                           f"date_of_birth IS NOT NULL AND NOT (date_of_birth RLIKE '{ISO_DATE_TEXT}'"
                           " AND try_to_date(date_of_birth, 'yyyy-MM-dd') IS NOT NULL)"))
    out += [RowRule(table, n, f, b) for n, f, b in CHECK_RULES.get(table, []) if f in fam]
    return out


def broken_rules_expr(rules: list[RowRule], extra_flags: list[tuple[str, str]] = ()) -> Column:
    """One expression: the sorted names of the rules a row breaks (empty when none)."""
    parts = [f"CASE WHEN {r.broken} THEN '{r.name}' END" for r in rules]
    parts += [f"CASE WHEN `{flag}` THEN '{name}' END" for flag, name in extra_flags]
    if not parts:
        return F.expr("CAST(array() AS array<string>)")
    return F.expr(f"array_sort(array_compact(array({', '.join(parts)})))")


def compare_value(df: DataFrame, name: str) -> Column:
    """What keys and unique values are compared by: text without regard to case."""
    dtype = df.schema[name].dataType
    return F.lower(df[name]) if isinstance(dtype, T.StringType) else df[name]


def _duplicate_flag(df: DataFrame, cols: list[str], flag: str) -> DataFrame:
    """Add boolean ``flag``: the row's compared values over ``cols`` are held by 2+ rows."""
    keys = [f"{flag}_k{i}" for i in range(len(cols))]
    keyed = df.select("*", *[compare_value(df, c).alias(k) for c, k in zip(cols, keys)])
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    dups = (keyed.where(present).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1).select(*keys, F.lit(True).alias(flag)))
    out = keyed.join(dups, keys, "left").drop(*keys)
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _orphan_flag(df: DataFrame, column: str, parent: DataFrame, parent_key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: the row's non-NULL ``column`` matches no ``parent_key``."""
    keys = (parent.select(F.col(parent_key).alias(f"{flag}_k")).where(F.col(f"{flag}_k").isNotNull())
            .distinct().withColumn(f"{flag}_hit", F.lit(True)))
    out = df.join(keys, df[column] == keys[f"{flag}_k"], "left")
    out = out.withColumn(flag, F.col(column).isNotNull() & F.col(f"{flag}_hit").isNull())
    return out.drop(f"{flag}_k", f"{flag}_hit")


def flag_rules(db: Db, table: str, families: Iterable[str] = ALL_FAMILIES) -> DataFrame:
    """Every row of ``table`` with ``_row_key`` and ``_broken``, the sorted rules it breaks."""
    fam = set(families)
    s = spec(table)
    df = db[table]
    df = df.withColumn("_row_key", row_key(df, s.primary_key))
    flags: list[tuple[str, str]] = []  # (flag column, rule name)
    if "primary_key" in fam:
        df = _duplicate_flag(df, list(s.primary_key), "_pk_dup")
        flags.append(("_pk_dup", "primary_key"))
    if "unique" in fam:
        for i, cols in enumerate(unique_keys(table)):
            df = _duplicate_flag(df, cols, f"_uq{i}")
            flags.append((f"_uq{i}", f"unique:{','.join(cols)}"))
    if "foreign_key" in fam:
        for i, ref in enumerate(s.references):
            if ref.parent not in db:
                continue
            df = _orphan_flag(df, ref.column, db[ref.parent], ref.parent_column, f"_fk{i}")
            flags.append((f"_fk{i}", f"foreign_key:{ref.column}"))
    broken = broken_rules_expr(row_rules(table, fam), flags)
    return df.withColumn("_broken", broken).drop(*[f for f, _ in flags])


def parted_by_suspicion(rows: DataFrame, table: str, references: Iterable[tuple[str, DataFrame]]) -> tuple[DataFrame, DataFrame]:
    """(sound, suspect): the rows of ``table`` that surely hold keys and unique values alone and only existing references, and
    all others. Rows that share such a value are all suspect, and so are those without a whole key.

    ``references`` has the column and the parent keys of each reference.
    """
    key = list(spec(table).primary_key)
    found = []
    for columns in (key, *unique_keys(table)):
        compared = [compare_value(rows, c) for c in columns]
        found.append((compared, repeated_values(rows.select(*[c.alias(n) for c, n in zip(compared, columns, strict=True)]))))
    found += [([rows[column]], missing_values(rows.select(column), parents)) for column, parents in references]
    marked = with_suspicion(rows, found)
    suspect = F.col("_suspect") | reduce(or_, [F.col(c).isNull() for c in key])
    return marked.where(~suspect).drop("_suspect"), written(marked.where(suspect).drop("_suspect"), f"suspect-{table}")


def flag_all_rules(db: Db, table: str) -> DataFrame:
    """What :func:`flag_rules` gives for all rules, with only those rows moved that may share a value or lack a parent."""
    references = [(r.column, db[r.parent].select(r.parent_column)) for r in spec(table).references if r.parent in db]
    sound, suspect = parted_by_suspicion(db[table], table, references)
    frames = {r.parent: db[r.parent] for r in spec(table).references if r.parent in db}
    return flag_rules({table: sound}, table, ROW_FAMILIES).unionByName(flag_rules({**frames, table: suspect}, table))


def violations_of(flagged: DataFrame, table: str) -> DataFrame:
    """(table_name, rule, row_key) for every broken rule of a flagged table, repeats kept."""
    return (flagged.where(F.size("_broken") > 0)
            .select(F.lit(table).alias("table_name"), F.explode("_broken").alias("rule"),
                    F.col("_row_key").alias("row_key")))


def _family_tables(families: set[str]) -> list[str]:
    """Tables that have at least one rule in ``families``."""
    out = []
    for t in TABLE_NAMES:
        s = spec(t)
        if (row_rules(t, families) or "primary_key" in families
                or ("unique" in families and s.unique)
                or ("foreign_key" in families and s.references)):
            out.append(t)
    return out


def _row_rule_violations(df: DataFrame, table: str, families: set[str]) -> DataFrame | None:
    rules = row_rules(table, families)
    if not rules:
        return None
    # Key text is built only for the (few) rows that break something.
    flagged = df.withColumn("_broken", broken_rules_expr(rules)).where(F.size("_broken") > 0)
    return flagged.select(F.lit(table).alias("table_name"), F.explode("_broken").alias("rule"),
                          row_key(df, spec(table).primary_key).alias("row_key"))


def _compare_text(df: DataFrame, cols: list[str]) -> Column:
    """The compared value of ``cols`` as one canonical text: text parts lower-cased, other
    parts in their text form, encoded as a JSON array so distinct tuples never collide.
    Keys of every table share this one type, so all tables can be checked in one job."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [f"lower(`{c}`)" if isinstance(types[c], T.StringType) else f"CAST(`{c}` AS STRING)"
             for c in cols]
    return F.expr(f"to_json(array({', '.join(parts)}))")


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def _key_violations(db: Db, tables: list[str]) -> DataFrame | None:
    """Row keys held (compared case-blind) by two or more rows.

    Each table counts its typed keys in as many tasks as it needs. Only keys with text parts are joined
    back, by a semi join with the repeated ones, for the spellings of their rows.
    """
    parts = []
    for t in tables:
        key = list(spec(t).primary_key)
        rows = db[t].select(*key).dropna()
        texts = [c for c in key if isinstance(rows.schema[c].dataType, T.StringType)]
        lowered = rows.withColumns({c: F.lower(c) for c in texts}) if texts else rows
        repeated = repeated_values(lowered)
        if texts:
            compared = [f"_{i}" for i in range(len(key))]
            same = [(F.lower(rows[c]) if c in texts else rows[c]) == F.col(n) for c, n in zip(key, compared, strict=True)]
            repeated = rows.join(repeated.toDF(*compared), same, "left_semi")
        parts.append(repeated.select(F.lit(t).alias("table_name"), F.lit("primary_key").alias("rule"),
                                     row_key(repeated, key).alias("row_key")))
    return _union_all(parts) if parts else None


def _unique_violations(db: Db, tables: list[str]) -> DataFrame | None:
    """Row keys of rows whose unique value (case-blind) is held by two or more rows. The
    repeated values are found with one aggregate over all unique columns and joined back with
    a semi join; on healthy data that set is tiny and is broadcast."""
    parts = []
    for t in tables:
        df = db[t]
        for cols in unique_keys(t):
            parts.append(df.dropna(subset=cols).select(
                F.lit(t).alias("table_name"), F.lit(f"unique:{','.join(cols)}").alias("rule"),
                _compare_text(df, cols).alias("_v"), row_key(df, spec(t).primary_key).alias("row_key")))
    if not parts:
        return None
    keyed = _union_all(parts)
    repeated = (keyed.groupBy("table_name", "rule", "_v").agg(F.count(F.lit(1)).alias("_n"))
                .where("_n > 1").select("table_name", "rule", "_v"))
    return keyed.join(repeated, ["table_name", "rule", "_v"], "left_semi").select("table_name", "rule", "row_key")


def _reference_violations(db: Db, tables: list[str]) -> DataFrame | None:
    """Child rows whose non-NULL reference matches no parent key.

    The missing keys are found from distinct references alone, so no task holds the rows of a frequent one. Only rows that may
    have a missing key are then compared with them.
    """
    names, parts = set(db), []
    for t in tables:
        refs = [ref for ref in spec(t).references if ref.parent in names]
        if not refs:
            continue
        df = db[t]
        lacking = written(_union_all([
            missing_values(df.select(ref.column), db[ref.parent].select(ref.parent_column))
            .select(F.lit(ref.column).alias("_column"), F.col("value").cast("long").alias("_ref")) for ref in refs]), "missing-keys")
        found = [([df[ref.column].cast("long")], lacking.where(F.col("_column") == ref.column).select("_ref")) for ref in refs]
        rows = with_suspicion(df, found).where("_suspect")
        held = F.inline(F.array(*[F.struct(F.lit(ref.column).alias("_column"), F.col(ref.column).cast("long").alias("_ref")) for ref in refs]))
        parts.append(rows.select(row_key(df, spec(t).primary_key).alias("row_key"), held).join(lacking, ["_column", "_ref"], "left_semi")
                     .select(F.lit(t).alias("table_name"), F.concat(F.lit("foreign_key:"), "_column").alias("rule"), "row_key"))
    return _union_all(parts) if parts else None


def check(db: Db, families: Iterable[str], tables: Iterable[str] | None = None) -> DataFrame:
    """Violations of the given rule families over the given tables (default: all that have
    such rules), one row per distinct (table_name, rule, row_key).

    Row-local rules cost one scan per table; key, unique and reference rules are each one
    job over all tables together.
    """
    fam = set(families)
    names = list(tables) if tables else [t for t in _family_tables(fam) if t in set(db)]
    parts: list[DataFrame] = []
    for t in names:
        rows = _row_rule_violations(db[t], t, fam & ROW_FAMILIES)
        if rows is not None:
            parts.append(rows)
    if "primary_key" in fam:
        parts.append(_key_violations(db, names))
    if "unique" in fam:
        parts.append(_unique_violations(db, names))
    if "foreign_key" in fam:
        parts.append(_reference_violations(db, names))
    return _union_all([p for p in parts if p is not None]).distinct()


def integrity_audit(db: Db) -> DataFrame:
    """Every violation of every declared rule in all tables, conform:date_of_birth included."""
    return check(db, ALL_FAMILIES)


def quarantine_flags(df: DataFrame, table: str = "clinical_visit") -> DataFrame:
    """Row-local rules only: each row with ``broken_rules``, sorted, empty when it passes."""
    return df.withColumn("broken_rules", broken_rules_expr(row_rules(table, ROW_FAMILIES - {"conform"})))
