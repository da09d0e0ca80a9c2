"""Clinic tables stored in parts, so that a change rewrites only the parts it touches.

A table is split by month, by a range of keys or by delivery. Each part has a folder of its own, and the catalog knows which.
A change writes the new content of a part to a new folder and then points the catalog there. Files in use are never written
over, other parts keep theirs, and a delivery sent again replaces what it stored before instead of adding to it.

Parts of one change are switched one after another: after a failure in between, run the change again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsebook.schema import spec
from pulsebook.sources.tables import new_version_dir

PART = "stored_part"
#: Keys of one part: few enough to rewrite in a task or two, and enough to keep the number of parts low.
KEYS_A_PART = 1 << 20
NO_VALUE = "none"


def by_keys(column: str, keys_a_part: int = KEYS_A_PART) -> str:
    """Splits a table by ranges of a number column."""
    return f"coalesce(cast(floor({column} / {keys_a_part}) AS string), '{NO_VALUE}')"


def by_month(column: str) -> str:
    """Splits a table by the month of a time column."""
    return f"coalesce(date_format({column}, 'yyyy-MM'), '{NO_VALUE}')"


def _part(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", name):
        raise ValueError(f"the name of a part may hold letters, digits, dots, dashes and underscores: {name!r}")
    return f"PARTITION ({PART} = '{name}')"


class PartedTables(Mapping):
    """Tables of one catalog namespace, by name, with their files under ``location``. Reads give the declared columns."""

    def __init__(self, spark: SparkSession, namespace: str, location: str):
        self.spark, self.namespace, self.location = spark, namespace, location
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")

    def __getitem__(self, table: str) -> DataFrame:
        if table not in set(self):
            raise KeyError(table)
        return self.spark.table(self._name(table)).select(spec(table).column_names)

    def __iter__(self) -> Iterator[str]:
        return iter([r.tableName for r in self.spark.sql(f"SHOW TABLES IN `{self.namespace}`").collect() if not r.isTemporary])

    def __len__(self) -> int:
        return len(list(iter(self)))

    def _name(self, table: str) -> str:
        return f"`{self.namespace}`.`{table}`"

    def create(self, table: str, rows: DataFrame | None = None, split: str = f"'{NO_VALUE}'") -> None:
        """A new table that holds ``rows``, split by an expression such as ``by_month`` gives. Without one, name the part
        of every delivery to ``replace``."""
        columns = ", ".join(f"`{c.name}` {c.dtype.simpleString()}" for c in spec(table).columns)
        folder = new_version_dir(f"{self.location}/{self.namespace}", f"{table}-parts")
        quoted = split.replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE {self._name(table)} ({columns}, {PART} string) USING parquet PARTITIONED BY ({PART}) "
                       f"LOCATION '{folder}' TBLPROPERTIES ('split' = '{quoted}')")
        if rows is not None:
            self._store(table, rows.withColumn(PART, F.expr(split)), [])

    def split(self, table: str) -> str:
        """The expression that tells the part of a row."""
        return self.spark.sql(f"SHOW TBLPROPERTIES {self._name(table)} ('split')").first()["value"]

    def parts(self, table: str) -> dict[str, str]:
        """The folder of every part."""
        names = [r[0].split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {self._name(table)}").collect()]
        describe = f"DESCRIBE EXTENDED {self._name(table)}"
        found = {name: self.spark.sql(f"{describe} {_part(name)}").where("col_name = 'Location'") for name in names}
        return {name: location.first()["data_type"] for name, location in found.items()}

    def _store(self, table: str, rows: DataFrame, replaced: Iterable[str]) -> None:
        """Writes rows to new folders, one a part, points the catalog there, and drops replaced parts that are left empty."""
        folder = new_version_dir(f"{self.location}/{self.namespace}", table)
        rows.select(*spec(table).column_names, PART).hint("rebalance", PART).write.partitionBy(PART).parquet(folder)
        schema = rows.select(*spec(table).column_names, PART).schema
        filled = [r[0] for r in self.spark.read.schema(schema).parquet(folder).select(PART).distinct().collect()]
        known = {r[0].split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {self._name(table)}").collect()}
        for name in filled:
            place = f"{_part(name)} SET LOCATION" if name in known else f"ADD {_part(name)} LOCATION"
            self.spark.sql(f"ALTER TABLE {self._name(table)} {place} '{folder}/{PART}={name}'")
        for name in known.intersection(replaced).difference(filled):
            self.spark.sql(f"ALTER TABLE {self._name(table)} DROP {_part(name)}")
        self.spark.catalog.refreshTable(self._name(table))

    def replace(self, table: str, part: str, rows: DataFrame) -> None:
        """Makes ``rows`` the whole content of one part, such as a month or a delivery, however often it is sent."""
        _part(part)
        self._store(table, rows.withColumn(PART, F.lit(part)), [part])

    def rewrite(self, table: str, column: str, keys: DataFrame, change: Callable[[DataFrame], DataFrame]) -> tuple[int, int]:
        """Applies ``change`` to the parts in which ``column`` has one of the ``keys`` (one column of that name).

        Parts that changed rows move to are rewritten as well. Returns the number of rows before and after in all of these.
        """
        stored, split = self.spark.table(self._name(table)), F.expr(self.split(table))
        hit = stored.join(keys, column, "left_semi")
        touched = hit.select(PART).unionAll(change(hit.drop(PART)).select(split))
        parts = sorted(r[0] for r in touched.distinct().collect())
        old = stored.where(F.col(PART).isin(parts))
        before = old.count()
        if parts:
            self._store(table, change(old.drop(PART)).withColumn(PART, split), parts)
        return before, self.spark.table(self._name(table)).where(F.col(PART).isin(parts)).count()
