"""Split rows into those passing every row-local rule and a quarantine listing the rules
each failing row breaks.

Both outputs come from one pass: rows are written once, partitioned by their status, so the
clean table is ``<out>/status=clean`` and the quarantine ``<out>/status=quarantined``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsebook.operators.validate import quarantine_flags


def split_visits(visits: DataFrame, out_dir: str, table: str = "clinical_visit") -> DataFrame:
    """Write clean and quarantined rows of ``table``; return (visit_id, broken_rules) for
    every input row, repeats included, read back from what was written."""
    flagged = quarantine_flags(visits, table)
    status = F.when(F.size("broken_rules") == 0, "clean").otherwise("quarantined")
    flagged = flagged.withColumn("status", status)
    flagged.write.partitionBy("status").parquet(out_dir)
    back = visits.sparkSession.read.schema(flagged.schema).parquet(out_dir)
    return back.select("visit_id", "broken_rules")
