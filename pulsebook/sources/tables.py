"""Typed scans and writes of the clinic tables.

Raw tables are one Parquet file (or folder) per table, named after the table. Every read uses
the declared schema from :mod:`pulsebook.schema`, never an inferred one, so column order and
types are stable whatever the files carry.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsebook.schema import OUTSIDE_TABLES, TABLE_NAMES, TABLES, spec


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw table under its declared schema; rows come back unchanged."""
    return spark.read.schema(spec(name).schema).parquet(table_path(base, name))


class ClinicTables(Mapping):
    """Lazy mapping from table name to its typed ``DataFrame``.

    Tables are scanned on first access; replacing an entry (``with_table``) returns a new
    mapping, which is how the referential actions hand back changed tables.
    """

    def __init__(self, spark: SparkSession, base: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base = base
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.base is None or name not in TABLES | OUTSIDE_TABLES:
                raise KeyError(name)
            self._frames[name] = scan_table(self.spark, self.base, name)
        return self._frames[name]

    def __iter__(self):
        names = list(TABLE_NAMES) if self.base is not None else []
        return iter(dict.fromkeys(names + list(self._frames)))

    def __len__(self) -> int:
        return len(list(iter(self)))

    def with_table(self, name: str, df: DataFrame) -> "ClinicTables":
        frames = dict(self._frames)
        frames[name] = df
        return ClinicTables(self.spark, self.base, frames)


def load_db(spark: SparkSession, base: str) -> ClinicTables:
    return ClinicTables(spark, base)


def new_version_dir(root: str, label: str) -> str:
    """A fresh folder name for a new table version; existing versions are never overwritten."""
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, name: str) -> str:
    """Write ``df`` typed as table ``name`` to ``path`` and return the path."""
    cols = spec(name).column_names
    df.select(*cols).write.mode("errorifexists").parquet(path)
    return path


def write_tables(spark: SparkSession, db: Mapping[str, DataFrame], namespace: str,
                 location: str, names: Iterable[str] = TABLE_NAMES) -> dict[str, DataFrame]:
    """Persist tables into one catalog namespace, created if missing, and read them back.

    Each table is written to a new folder under ``location`` first and the catalog entry is
    then pointed at it, so a table is never overwritten while a query may still read it.
    Returns the read-back tables.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    out = {}
    for name in names:
        path = new_version_dir(f"{location.rstrip('/')}/{namespace}", name)
        df = db[name].select(*[F.col(c).cast(t.dtype) for c, t in
                               ((c.name, c) for c in spec(name).columns)])
        df.write.mode("errorifexists").parquet(path)
        spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{name}`")
        spark.catalog.createTable(f"{namespace}.{name}", path=path, source="parquet",
                                  schema=spec(name).schema)
        out[name] = spark.table(f"`{namespace}`.`{name}`")
    return out


def append_rows(spark: SparkSession, table_dir: str, name: str, batch: DataFrame,
                now=None) -> DataFrame:
    """Append a batch naming a subset of columns to a stored table, filling omitted ones.

    Omitted columns take their declared default (``now`` for load-time columns) or NULL.
    The batch is written as new files inside the table folder; existing files are untouched.
    Returns the table as stored afterwards.
    """
    from pulsebook.operators.load import apply_defaults

    filled = apply_defaults(batch, name, now=now)
    filled.select(*spec(name).column_names).write.mode("append").parquet(table_dir)
    return spark.read.schema(spec(name).schema).parquet(table_dir)
