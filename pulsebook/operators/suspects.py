"""Telling most rows of a table apart from the few that may share a key or lack a parent, without moving them.

Repeated and missing values are found from the compared columns alone. They set bits of a bitmap whose size is fixed, which
is sent to the rows. A row without such a bit surely has no such value. The others, few on healthy data, may have one
and are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsebook.session import written

BITMAP_BITS = 1 << 25
#: Values that one task counts at a time, so that its memory does not grow with the table.
VALUES_A_TASK = 1 << 18

Found = Iterable[tuple[list[Column], DataFrame]]


def repeated_values(values: DataFrame) -> DataFrame:
    """The distinct rows of ``values`` without NULL that occur at least twice."""
    values = values.dropna()
    tasks = 1 + values.count() // VALUES_A_TASK
    return values.repartition(tasks, *values.columns).groupBy(*values.columns).count().where("count > 1").drop("count")


def missing_values(values: DataFrame, parents: DataFrame) -> DataFrame:
    """The distinct non-NULL values of one column that ``parents``, of one column too, does not hold."""
    values, parents = values.dropna().distinct().toDF("value"), parents.toDF("parent")
    return values.join(parents, F.col("value") == F.col("parent"), "left_anti")


def _bit(number: int, columns: Iterable[Column]) -> Column:
    return F.pmod(F.xxhash64(F.lit(number), *columns), F.lit(BITMAP_BITS))


def with_suspicion(rows: DataFrame, found: Found, name: str = "_suspect") -> DataFrame:
    """``rows`` with a boolean column: false only if the columns of each entry hold none of the values found for them."""
    found = list(found)
    if not found:
        return rows.withColumn(name, F.lit(False))
    bits = reduce(DataFrame.unionAll, [values.select(_bit(n, map(F.col, values.columns)).alias("bit")) for n, (_, values) in enumerate(found)])
    bitmap = written(bits.groupBy(F.shiftright("bit", 6).alias("place"))
                     .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 AS int))")).alias("bits")), "suspects")
    own, suspect = rows.columns, F.lit(False)
    for n, (columns, _) in enumerate(found):
        rows = (rows.withColumn(f"_bit{n}", _bit(n, columns))
                .join(F.broadcast(bitmap.toDF(f"_place{n}", f"_bits{n}")), F.shiftright(f"_bit{n}", 6) == F.col(f"_place{n}"), "left"))
        suspect = suspect | F.coalesce(F.expr(f"shiftrightunsigned(_bits{n}, cast(_bit{n} & 63 AS int)) & 1L = 1L"), F.lit(False))
    return rows.select(*own, suspect.alias(name))
