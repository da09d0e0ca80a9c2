"""Line dedup: a repeated line stays only in the first document that holds it.

A line's key is the line without white space at its ends and with A-Z in lower case. Keys of at
least ``MIN_KEY`` characters count as repeated when a document with a smaller id holds them; then
all lines with that key go. Shorter keys (empty lines, list bullets) always stay.

The keys seen so far live in ``LineRuns``: sorted runs of (key hash, first document) in levels, as
a log-structured merge tree has them. Each new batch of documents anti-joins the runs by merging,
writes the keys it is first to hold as a run of its own, and full levels are merged into the next.
A delivery therefore costs its own size plus one pass over the runs, never a second look at
earlier texts. Everything is DataFrame operations; joins are on (key, document), so that a line
found in a third of all documents spreads over all tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsebook.llm.columns import keeps_columns
from pulsebook.session import work_dir, written

MIN_KEY = 10
WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LAST_ID = 2**63 - 1


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


class LineRuns:
    """Levelled sorted runs of line keys under one folder; ``fanout`` runs fill a level."""

    def __init__(self, spark: SparkSession, folder: str, fanout: int = 2):
        self.spark, self.folder, self.fanout = spark, folder, fanout
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _write(self, run: DataFrame, level: int) -> str:
        path = f"{self.folder}/level={level}/run={self.written}"
        self.written += 1
        run.sortWithinPartitions("key").write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)
        return path

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema("key binary, holder long").parquet(*paths)

    def compact(self) -> None:
        """Merge each full level into one sorted run of the next; runs never share a key."""
        level = 0
        while level < len(self.levels):
            if len(self.levels[level]) >= self.fanout:
                full, self.levels[level] = self.levels[level], []
                self._write(self._read(full), level + 1)
            level += 1

    def add(self, lines: DataFrame) -> DataFrame:
        """Take in a batch of (key, id): returns its new run, the (key, holder) no run had before.
        Ids of later batches must be larger than those of earlier ones."""
        self.compact()
        first = lines.groupBy("key").agg(F.min("id").alias("holder"))
        paths = [path for level in self.levels for path in level]
        if paths:
            first = first.join(self._read(paths).hint("merge"), "key", "left_anti")
        return self._read([self._write(first, 0)])


@keeps_columns
def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                batches: int = 4, runs: LineRuns | None = None) -> DataFrame:
    """``docs`` with repeated lines removed from ``text_col``, and n_lines and n_dropped added
    (columns of those names are replaced).

    Documents go through the runs in ``batches`` of ascending ids. Pass ``runs`` of earlier
    deliveries to drop lines that those already held. Rows that share an id count as one document.
    Rows without an id come after all others and count as one document too. A null text becomes
    one empty line; an empty table stays empty.
    """
    spark = docs.sparkSession
    runs = runs or LineRuns(spark, work_dir(spark, "line-runs"))
    ident = F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(LAST_ID))
    text = F.col(f"`{text_col}`")
    row = F.xxhash64(ident, text)
    key = F.translate(F.btrim(F.col("line"), F.lit(WHITE_SPACE)), UPPER, LOWER)
    cuts = docs.select(ident.alias("id")).approxQuantile("id", [i / batches for i in range(1, batches)], 0.01)
    batch = reduce(lambda a, b: a + b, [(F.col("id") > F.lit(int(c))).cast("int") for c in cuts or []], F.lit(0))
    lines = written(
        docs.select(ident.alias("id"), row.alias("row"), F.posexplode(lines_of(text)).alias("pos", "line"))
        .withColumn("line", key).where(F.char_length("line") >= MIN_KEY)
        .select("id", "row", "pos", F.unhex(F.md5("line")).alias("key"), batch.alias("batch")), "lines")
    dropped = []
    for number in range(batches):
        own = lines.where(F.col("batch") == number)
        held = runs.add(own).withColumnRenamed("holder", "id")
        dropped.append(own.join(held, ["key", "id"], "left_anti").select("row", "pos"))
    gone = (reduce(DataFrame.unionAll, dropped).groupBy("row")
            .agg(F.collect_set("pos").alias("_gone")).withColumnRenamed("row", "_row"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_gone")
    kept_text = F.when(F.col("_gone").isNull(), F.coalesce(text, F.lit(""))).otherwise(
        F.array_join(F.transform(kept, lambda i: F.col("_lines")[i]), "\n"))
    return (docs.withColumn("_row", row).join(gone, "_row", "left").withColumn("_lines", lines_of(text))
            .withColumns({text_col: kept_text, "n_lines": F.size("_lines").cast("long"),
                          "n_dropped": F.coalesce(F.size("_gone"), F.lit(0)).cast("long")})
            .drop("_row", "_gone", "_lines"))
