"""Mixing sources to target weights.

The mix shares a budget of words among sources by weight. No source is repeated more than
``max_epochs`` times: capped water-filling clamps the sources whose share exceeds that, and shares
what they cannot take among the others by weight, until no target is above its cap. A source
then gives its documents in whole repetitions, and one more time those documents that come first in a
seeded random order, up to the words that the fractional repetition asks for.

Which documents get the extra copy depends only on one threshold per source, so a mix of any size
is applied by a join with the table of sources. The thresholds come from sums over slices of the
random order; only the slice that holds a source's threshold is looked at document by document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsebook.llm.columns import keeps_columns
from pulsebook.session import written

NOT_WHITE = r"[^\x20\x09-\x0D]+"
SLICE_BITS = 12


def word_count(text: Column) -> Column:
    """Words of a text; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(NOT_WHITE)), F.lit(0)).cast("long")


def cyclic_weights(sizes: DataFrame, cycle: list[float]) -> DataFrame:
    """(source, source_size, weight): sources in code point order, null last, weigh ``cycle``'s values in turn.
    ``sizes`` has one row for each source."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.select("source", "source_size", F.element_at(
        F.array(*[F.lit(float(w)) for w in cycle]), (place % len(cycle) + 1).cast("int")).alias("weight"))


def water_fill(sources: DataFrame, budget_share: float, max_epochs: float) -> DataFrame:
    """Adds ``target``: each source's words in a mix of ``budget_share`` times all words.

    Sources meet their cap in ascending order of cap / weight. With the caps of the first k taken
    out, the water level is what remains of the budget over the remaining weight; the right k is the
    first at which the next source stays below its cap.
    """
    level = F.col("source_size") * max_epochs / F.col("weight")
    order = Window.orderBy(level, F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    cap = F.col("source_size") * max_epochs
    filled = (sources.withColumn("_level", level)
              .withColumn("_budget", budget_share * F.sum("source_size").over(everything))
              .withColumn("_left", F.col("_budget") - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
              .withColumn("_weight", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
              .withColumn("_water", F.when(F.col("_level") * F.col("_weight") >= F.col("_left"),
                                           F.greatest(F.col("_left"), F.lit(0.0)) / F.col("_weight")))
              .withColumn("_water", F.first("_water", ignorenulls=True).over(
                  order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))))
    target = F.least(cap, F.coalesce(F.col("_water") * F.col("weight"), cap))
    return filled.select("source", "source_size", "weight", target.cast("double").alias("target"))


def plan_mix(docs: DataFrame, cycle: list[float], budget_share: float, max_epochs: float, seed: int,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """(documents, sources): the ids with size and place in the random order, and for each source its
    target, its whole repetitions and the place up to which documents come once more.

    The extra copies of a source add up to the fractional repetition but for half a document. Documents of
    one source that share id and text hash to one place and are taken or left together.
    """
    ident, text = F.col(f"`{id_col}`"), F.col(f"`{text_col}`")
    sized = written(docs.select(ident.alias("doc_id"), F.col(f"`{source_col}`").cast("string").alias("source"),
                                word_count(text).alias("size"), _place(ident, text, seed).alias("place")), "mix-sizes")
    part = F.shiftrightunsigned("place", 63 - SLICE_BITS)
    slices = sized.groupBy("source", part.alias("part")).agg(F.sum("size").alias("words"))
    sizes = slices.groupBy("source").agg(F.sum("words").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = (water_fill(cyclic_weights(sizes, cycle), budget_share, max_epochs)
               .withColumn("whole", F.floor(rate + 1e-12))
               .withColumn("extra", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0))))
    sources = written(sources, "mix-sources")
    running = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    wanted = sources.select(F.col("source").alias("_source"), "extra")
    same = F.col("source").eqNullSafe(F.col("_source"))
    edge = (slices.withColumn("start", F.coalesce(F.sum("words").over(running), F.lit(0)))
            .join(wanted, same)
            .where((F.col("start") < F.col("extra")) & (F.col("extra") <= F.col("start") + F.col("words")))
            .select("_source", F.col("part").alias("_part"), "start", "extra"))
    one = Window.partitionBy("source").orderBy("place")
    inside = (sized.withColumn("part", part).join(edge, same & (F.col("part") == F.col("_part")))
              .groupBy("source", "place").agg(F.sum("size").alias("size"), F.first("start").alias("start"),
                                              F.first("extra").alias("extra"))
              .withColumn("end", F.col("start") + F.sum("size").over(one))
              .where(F.col("end") - F.col("size") / 2 <= F.col("extra"))
              .groupBy("source").agg(F.max("place").alias("inside")))
    first = edge.select(F.col("_source").alias("source"), (F.shiftleft(F.col("_part").cast("long"), 63 - SLICE_BITS) - 1).alias("outside"))
    limits = (first.withColumnRenamed("source", "_s").join(inside, F.col("_s").eqNullSafe(F.col("source")), "left")
              .select(F.col("_s").alias("_source"), F.coalesce("inside", "outside").alias("limit")))
    return sized, written(sources.join(limits, same, "left").select(
        "source", "source_size", "target", "whole", F.coalesce("limit", F.lit(-1)).alias("limit")), "mix-plan")


def _place(ident: Column, text: Column, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), ident, F.xxhash64(text)), 1)


def repetitions(place: Column) -> Column:
    """How often a document at ``place`` comes, beside the columns of its source's plan."""
    return (F.col("whole") + (place <= F.col("limit")).cast("long")).cast("long")


@keeps_columns
def mix_sources(docs: DataFrame, cycle: list[float], budget_share: float = 1.5, max_epochs: float = 2.0, seed: int = 17,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed documents: every row of ``docs`` as often as the mix takes it, with its own columns.

    Documents without words weigh nothing; they follow their source's whole repetitions and its threshold
    as others do. A null source is a source of its own. An empty table gives an empty mix.
    """
    _, sources = plan_mix(docs, cycle, budget_share, max_epochs, seed, id_col, text_col, source_col)
    plan = sources.select(F.col("source").alias("_source"), F.col("whole"), F.col("limit"))
    named = docs.select(F.struct("*").alias("_doc"), F.col(f"`{source_col}`").cast("string").alias("source"),
                        _place(F.col(f"`{id_col}`"), F.col(f"`{text_col}`"), seed).alias("_place"))
    return (named.join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .select("_doc", F.explode(F.array_repeat(F.lit(0), repetitions(F.col("_place")).cast("int"))))
            .select("_doc.*"))
