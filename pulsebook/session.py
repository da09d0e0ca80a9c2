"""Where jobs keep their working files.

Jobs that cut lineage or write new table versions use shared storage named by the session,
never a machine-local folder: ``spark.checkpoint.dir`` for checkpoints and
``spark.pulsebook.work.dir`` (falling back to the checkpoint folder, then the SQL warehouse) for
written tables, stream checkpoints and report folders. A checkpoint folder is only set when
the session has none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set under the work folder only when it is unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = f"{_base_work_dir(spark)}/checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def _base_work_dir(spark: SparkSession) -> str:
    for key in ("spark.pulsebook.work.dir", "spark.checkpoint.dir", "spark.sql.warehouse.dir"):
        value = spark.conf.get(key, None)
        if value and not (key.startswith("spark.sql") and _only_here(spark, value)):
            return value.rstrip("/")
    raise RuntimeError("no shared work folder: set spark.pulsebook.work.dir or spark.checkpoint.dir")


def _only_here(spark: SparkSession, folder: str) -> bool:
    """Whether a folder lies on this machine while tasks run on others."""
    master = spark.sparkContext.master
    return not (master == "local" or master.startswith("local[")) and (folder.startswith("file:") or ":" not in folder)


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the session's work folder for one run of a job."""
    return f"{_base_work_dir(spark)}/pulsebook/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder so later stages and retries read it back
    instead of recomputing its whole lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stable_dir(spark: SparkSession, label: str) -> str:
    """A fixed folder under the session's work folder, for jobs whose reruns replace output."""
    return f"{_base_work_dir(spark)}/pulsebook/{label}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to a new folder of the shared work folder, and read back from
    there: computed once, and safe from the loss of executors."""
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
