"""Structured Streaming jobs over clinic files as they land.

Sources are file streams read under the declared schema (``readStream.schema(...)``), so
new Parquet files in a table folder become new micro-batches. Every job keeps its progress
and operator state in a checkpoint folder, so a stopped job restarts after its last
committed batch.

Sinks are exactly-once:

* appends use the Parquet file sink, whose commit log lists exactly the committed files;
* aggregates run in update mode and each micro-batch's changed groups are written to
  ``<sink>/batch_id=<n>`` with overwrite, so a replayed batch rewrites the same folder. The
  current table is the latest version of each key across batches
  (:func:`current_from_changelog`).

Visit and invoice times carry no zone. Watermarks need instants, so event time is the wall
clock read as UTC (:func:`wall_clock_instant`), which keeps hour windows on wall-clock hours
whatever the session's zone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsebook.functions import current_invoice_order, month_label, ntz_literal
from pulsebook.operators.validate import broken_rules_expr, row_rules
from pulsebook.schema import spec

EPOCH = dt.datetime(1970, 1, 1)


def wall_clock_instant(c: str | Column) -> Column:
    """A zone-less timestamp as the instant with the same wall clock in UTC."""
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", ntz_literal(EPOCH), col))


def instant_wall_clock(c: str | Column) -> Column:
    """Inverse of :func:`wall_clock_instant`."""
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_add("MICROSECOND", F.unix_micros(col), ntz_literal(EPOCH))


def table_stream(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None,
                 base_path: str | None = None) -> DataFrame:
    """New files under ``path`` (a landing folder, or a glob of files) as a stream of
    ``table`` rows, under the declared schema. ``base_path`` names the folder holding
    ``path`` when ``path`` is a single file."""
    reader = spark.readStream.schema(spec(table).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if base_path:
        # A plain file path would become its own base path; a glob matching exactly that
        # file lets the folder serve as the base.
        reader = reader.option("basePath", base_path)
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def _run(writer, checkpoint: str) -> None:
    """Process everything available now, commit, and stop."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _changelog_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
    return write


def run_changelog(updates: DataFrame, sink: str, checkpoint: str) -> None:
    """Run an update-mode aggregate, writing each batch's changed groups to ``sink``."""
    _run(updates.writeStream.outputMode("update").foreachBatch(_changelog_writer(sink)), checkpoint)


def current_from_changelog(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """The latest value of every key across all committed batches of a changelog sink."""
    return latest_of(spark.read.parquet(sink), keys)


def latest_of(log: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key with the greatest ``batch_id``, without that column."""
    payload = [c for c in log.columns if c != "batch_id"]
    best = (log.groupBy(*keys)
            .agg(F.max(F.struct(F.col("batch_id").alias("_b"),
                                F.struct(*[F.col(c) for c in payload]).alias("_p"))).alias("_m")))
    return best.select(*[F.col(f"_m._p.{c}").alias(c) for c in payload])


# ------------------------------------------------------------------ ingestion


def ingest_files(spark: SparkSession, source: str, table: str, table_dir: str, checkpoint: str,
                 files_per_batch: int | None = None, base_path: str | None = None) -> DataFrame:
    """Append every new file under ``source`` to the table at ``table_dir`` exactly once.

    Restarting with the same checkpoint resumes after the last committed batch; the file
    sink's commit log guarantees no file is loaded twice or half. Returns the stored rows.
    """
    stream = table_stream(spark, source, table, files_per_batch, base_path)
    _run(stream.writeStream.format("parquet").option("path", table_dir), checkpoint)
    return spark.read.schema(spec(table).schema).parquet(table_dir)


# ------------------------------------------------------------------ aggregates


def department_billing_stream(spark: SparkSession, invoices: DataFrame, db: Mapping[str, DataFrame],
                              sink: str, checkpoint: str) -> DataFrame:
    """Monthly department billing kept current while invoices stream in.

    The streaming state holds sums per (department, month, invoice), so that distinct invoices are counted exactly.
    Each micro-batch stores its changed invoices by month under ``sink/invoices``, and writes the new rows of the
    months they belong to, late ones too, to ``sink/months``. Only those months are read back. Returns the latest row
    of every month.
    """
    v = db["clinical_visit"].select("visit_id", "department_id", "visit_start")
    d = db["department"].select("department_id", F.col("name").alias("department_name"))
    rows = (invoices.select("invoice_id", "visit_id", "total_amount", "paid_amount")
            .join(v, "visit_id").join(d, "department_id"))
    state = (rows.groupBy("department_name", month_label("visit_start").alias("billing_month"),
                          "invoice_id")
             .agg(F.sum("total_amount").alias("billed"), F.sum("paid_amount").alias("paid")))

    def write(batch: DataFrame, batch_id: int) -> None:
        own = f"{sink}/invoices/batch_id={batch_id}"
        batch.write.mode("overwrite").partitionBy("billing_month").parquet(own)
        stored = batch.sparkSession.read.schema(state.schema.add("batch_id", "long"))
        months = [r.billing_month for r in stored.parquet(own).select("billing_month").distinct().collect()]
        touched = F.col("billing_month").isin([m for m in months if m is not None])
        if None in months:
            touched = touched | F.col("billing_month").isNull()
        log = stored.parquet(f"{sink}/invoices").where(touched & (F.col("batch_id") <= batch_id))
        (latest_of(log, ["department_name", "billing_month", "invoice_id"])
         .groupBy("department_name", "billing_month")
         .agg(F.count("invoice_id").alias("total_invoices"), F.sum("billed").alias("total_billed_amount"),
              F.sum("paid").alias("total_paid_amount"))
         .write.mode("overwrite").parquet(f"{sink}/months/batch_id={batch_id}"))

    _run(state.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    return current_from_changelog(spark, f"{sink}/months", ["department_name", "billing_month"])


def hourly_visit_counts_stream(spark: SparkSession, visits: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Visits per department and wall-clock hour; rows arriving late still count."""
    hour = F.date_trunc("hour", F.col("visit_start")).alias("window_start")
    counts = visits.groupBy("department_id", hour).agg(F.count(F.lit(1)).alias("visits"))
    run_changelog(counts, sink, checkpoint)
    cur = current_from_changelog(spark, sink, ["department_id", "window_start"])
    return cur.select("department_id", "window_start",
                      F.timestamp_add("HOUR", F.lit(1), F.col("window_start")).alias("window_end"),
                      "visits")


def closed_hourly_visit_counts_stream(spark: SparkSession, visits: DataFrame, sink: str, checkpoint: str,
                                      lateness: str = "2 hours") -> DataFrame:
    """Hourly visit counts per department, each hour emitted once when the watermark (the
    latest visit start seen, minus ``lateness``) passes its end; rows for closed hours are
    dropped, so state stays bounded."""
    timed = visits.withColumn("_event", wall_clock_instant("visit_start")).withWatermark("_event", lateness)
    counts = timed.groupBy("department_id", F.window("_event", "1 hour").alias("_w")).agg(
        F.count(F.lit(1)).alias("visits"))
    out = counts.select("department_id", instant_wall_clock("_w.start").alias("window_start"),
                        instant_wall_clock("_w.end").alias("window_end"), "visits")
    _run(out.writeStream.outputMode("append").format("parquet").option("path", sink), checkpoint)
    return spark.read.parquet(sink)


def patient_balance_stream(spark: SparkSession, invoices: DataFrame, visits: DataFrame, sink: str,
                           checkpoint: str) -> DataFrame:
    """Each patient's outstanding balance over the current version of every invoice.

    The streaming state holds one current row per invoice (a ``max`` over the ordering
    struct, so a later version replaces an earlier one whatever order they arrive in).
    """
    cols = spec("invoice").column_names
    order = current_invoice_order(*cols)
    current = (invoices.groupBy("invoice_id")
               .agg(F.max(F.struct(order.alias("o"), F.struct(*[F.col(c) for c in cols]).alias("p")))
                    .alias("_best"))
               .select(*[F.col(f"_best.p.{c}").alias(c) for c in cols if c != "invoice_id"], "invoice_id"))
    run_changelog(current, sink, checkpoint)
    cur = current_from_changelog(spark, sink, ["invoice_id"])
    owners = visits.select("visit_id", "patient_id").distinct()
    return (cur.join(owners, "visit_id")
            .groupBy("patient_id")
            .agg(F.count_distinct("invoice_id").alias("invoices"),
                 F.sum(F.col("total_amount") - F.col("paid_amount")).cast("decimal(38,2)").alias("outstanding")))


# -------------------------------------------------------------- row handling


def validate_vitals_stream(spark: SparkSession, vitals: DataFrame, clean_sink: str, quarantine_sink: str,
                           checkpoint: str) -> DataFrame:
    """Check readings as they arrive: valid rows go to ``clean_sink``; each failed rule of an
    invalid row becomes one row of ``quarantine_sink``. Returns the quarantine rows."""
    rules = [r for r in row_rules("visit_vitals", {"paired", "range"}) if r.name in ("ck_bp", "ck_hr")]
    cols = spec("visit_vitals").column_names

    def split(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.withColumn("_broken", broken_rules_expr(rules))
        flagged.where(F.size("_broken") == 0).select(*cols).write.mode("overwrite").parquet(
            f"{clean_sink}/batch_id={batch_id}")
        (flagged.where(F.size("_broken") > 0)
         .select(*cols, F.explode("_broken").alias("broken_rule"))
         .write.mode("overwrite").parquet(f"{quarantine_sink}/batch_id={batch_id}"))

    _run(vitals.writeStream.foreachBatch(split), checkpoint)
    return spark.read.parquet(quarantine_sink).drop("batch_id")


def dedup_stream(spark: SparkSession, rows: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Emit each distinct row once, however late its repeats arrive (all columns compared,
    NULL equal to NULL). The seen-row state lives in the checkpoint across restarts."""
    distinct = rows.dropDuplicates(rows.columns)
    _run(distinct.writeStream.outputMode("append").format("parquet").option("path", sink), checkpoint)
    return spark.read.schema(rows.schema).parquet(sink)
