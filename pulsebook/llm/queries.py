"""Each operator applied to the whole of its table in a data folder, with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsebook.llm import (html_extraction, language_id, language_model, line_dedup, near_dedup, packing, phrases, quality_rules,
                           source_mixing)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def dedup_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts of every document and the SHA-256 of what line dedup leaves of its text."""
    kept = line_dedup.dedup_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


SOURCE_WEIGHTS = [3, 1, 2]


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of half as many words again takes, no text more than twice."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    sized, sources = source_mixing.plan_mix(docs, SOURCE_WEIGHTS, budget_share=1.5, max_epochs=2.0, seed=17)
    plan = sources.withColumnRenamed("source", "_source")
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * source_mixing.repetitions(F.col("place"))).alias("taken"), "source"))


def judge_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules measure in every document, and whether it stays."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return quality_rules.judge(docs, _table(spark, folder, "labels")).drop("text")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    return packing.pack(_table(spark, folder, "documents").select("doc_id", "text"))


def group_near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: the smallest doc_id among its exact and near copies."""
    return near_dedup.group_near_duplicates(_table(spark, folder, "documents").select("doc_id", "text"))


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from four fifths of those whose language is known."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = language_id.in_fold(F.col("doc_id"), 0)
    found = language_id.identify(docs.drop("lang"), docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = html_extraction.extract_text(_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def score_document_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of every document under a language model learnt from four fifths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = language_id.in_fold(F.col("doc_id"), 1)
    return language_model.score(docs, docs.where(~held_out)).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def mine_document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best phrases of each language in the documents."""
    return phrases.collocations(_table(spark, folder, "documents").select("lang", "text"))
