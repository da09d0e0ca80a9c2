"""From raw documents to packed training sequences.

Bad documents go first, so that their lines and texts never count as the first of their kind. Repeated lines go before
near copies are sought, because shared boilerplate hides them. What is left is mixed by source and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsebook.llm import line_dedup, near_dedup, packing, quality_rules, source_mixing
from pulsebook.llm.queries import SOURCE_WEIGHTS
from pulsebook.session import written


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules accept, judged with the labels of the folder."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality_rules.judge(docs, labels).where("kept").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that an earlier one holds, and with n_chars of what is left."""
    return line_dedup.dedup_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    return near_dedup.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return source_mixing.mix_sources(docs, SOURCE_WEIGHTS, budget_share=1.5, max_epochs=2.0, seed=17)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence of 2048 tokens."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each reads what the one before it wrote."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = written(stage(spark, docs, folder), f"corpus-stage-{number}")
    return docs
