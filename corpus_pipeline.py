"""From raw documents to packed training sequences.

Each stage reads what the one before it wrote.  All but the last return
documents with all their columns.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scorekit.llm import bin_packing, decontaminate, language, mixture, quality, simhash
from scorekit.llm.common import stored, table


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language the network recognises."""
    return language.documents_in_known_languages(docs)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules, learnt from ``labels``, accept."""
    return quality.good_documents(docs, table(spark, folder, "labels"))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without items of the ``benchmark`` table."""
    return decontaminate.clean_documents(docs, table(spark, folder, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where the tokens of each document go in packed sequences."""
    return bin_packing.packed_documents(docs)


STAGES = [("language", known_languages), ("quality", good_quality), ("near duplicates", one_of_each),
          ("decontamination", no_benchmark_items), ("packing", sequences)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written to
    the shared checkpoint folder and read again by the next."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs


def mixture_report(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, tokens and mean quality by language and source, before and
    after each stage that drops documents."""
    def applied(stage, docs):
        return stage(spark, docs, folder)
    return mixture.mixture_by_stage(table(spark, folder, "documents"), table(spark, folder, "labels"),
                                    [(name, partial(applied, stage)) for name, stage in STAGES[:-1]])
