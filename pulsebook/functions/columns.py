"""Column expressions shared by the reports and the integrity jobs.

All helpers return JVM-side ``Column`` expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal. Built from text, so neither the Python process's nor the
    session's time zone can shift it (a ``datetime`` literal would pass through an instant)."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """``first || ' ' || last``; NULL when either part is NULL (SQL CONCAT semantics)."""
    return F.concat(col(first), F.lit(" "), col(last))


def month_label(ts: str | Column) -> Column:
    """Calendar month of a timestamp or date as ``yyyy-MM`` text."""
    return F.date_format(col(ts), "yyyy-MM")


def strict_iso_date(text: str | Column) -> Column:
    """The date named by ``yyyy-MM-dd`` text, or NULL for any other text or an impossible date."""
    t = col(text)
    return F.when(t.rlike(ISO_DATE_TEXT), F.try_to_date(t, "yyyy-MM-dd"))


def age_in_years(birth: str | Column, as_of: str | Column) -> Column:
    """Completed years between two dates; a 29 February birthday counts from 1 March."""
    b, a = col(birth), col(as_of)
    before_birthday = (F.month(a) * 100 + F.dayofmonth(a)) < (F.month(b) * 100 + F.dayofmonth(b))
    return (F.year(a) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def norm_text(c: str | Column) -> Column:
    """Upper-case and trim: the canonical spelling of a coded value."""
    return F.upper(F.trim(col(c)))


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def key_part_sql(name: str, dtype: T.DataType) -> str:
    """SQL text of one key value: dates ``yyyy-MM-dd``, timestamps ``yyyy-MM-dd HH:mm:ss[.f]``,
    numbers and text as they are, NULL as ''."""
    c = _quoted(name)
    txt = f"date_format({c}, 'yyyy-MM-dd')" if isinstance(dtype, T.DateType) else f"CAST({c} AS STRING)"
    return f"coalesce({txt}, '')"


def row_key(df: DataFrame, key: Iterable[str]) -> Column:
    """The declared key of each row as text, parts joined by '|' (built as one expression)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [key_part_sql(k, types[k]) for k in key]
    return F.expr(parts[0] if len(parts) == 1 else f"concat_ws('|', {', '.join(parts)})")


def compare_key(df: DataFrame, cols: Iterable[str]) -> list[Column]:
    """Columns as compared by key and unique rules: text ignores case, other types as they are."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for c in cols:
        if isinstance(types[c], T.StringType):
            out.append(F.lower(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return out


def current_invoice_order(*extra: str) -> Column:
    """Ordering struct that picks the current version of an invoice with ``max``.

    Greatest paid_amount, then latest paid_at (NULL earliest), latest issued_at, smallest
    total_amount, smallest visit_id; trailing columns make the pick a whole, deterministic row.
    """
    return F.struct(
        F.col("paid_amount").alias("_paid"),
        F.col("paid_at").alias("_paid_at"),
        F.col("issued_at").alias("_issued"),
        (-F.col("total_amount")).alias("_neg_total"),
        (-F.col("visit_id")).alias("_neg_visit"),
        *[F.col(c) for c in extra],
    )


def latest_version(df: DataFrame, key: str, order: Column, columns: list[str]) -> DataFrame:
    """One row per ``key``: the row whose ``order`` struct is greatest, taken whole.

    A grouped ``max`` of a struct runs as a partial then final aggregate, so a key holding a
    large share of the rows never has to be gathered or sorted in one task.
    """
    payload = F.struct(*[F.col(c) for c in columns])
    best = df.groupBy(key).agg(F.max(F.struct(order.alias("o"), payload.alias("p"))).alias("_best"))
    return best.select(*[F.col(f"_best.p.{c}").alias(c) for c in columns])


def cast_to(df: DataFrame, ddl: str) -> DataFrame:
    """Select and cast ``df`` to an exact output schema given as DDL (``a bigint, b string``)."""
    schema = T.StructType.fromDDL(ddl)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
