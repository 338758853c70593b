"""What a corpus consists of after each cleaning stage, to set sampling weights."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.llm import quality
from scorekit.llm.common import stored
from scorekit.llm.tokens import encoded, tokenizer_definition


def measured(docs: DataFrame, labels: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The columns of documents with ``_tokens`` (the closing one included) and
    ``_quality``; other columns are left out."""
    definition = tokenizer_definition(tokenizer)

    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([len(ids) // 4 for ids in encoded(texts, definition)], dtype="int64")
    rows = docs.select("doc_id", "text", "lang", "source", "n_chars")
    return rows.withColumns({"_tokens": F.pandas_udf(count, "long")(F.col("text").cast("string")),
                             "_quality": quality.train(docs, labels).column()})


def mixture_by_stage(docs: DataFrame, labels: DataFrame, stages: list[tuple[str, Callable[[DataFrame], DataFrame]]],
                     tokenizer: str | None = None) -> DataFrame:
    """(stage_no, stage, lang, source, documents, tokens, mean_quality,
    token_share): a row for each language and source that ``docs`` (stage 0,
    ``input``) and the result of each stage hold.

    Every document is measured once; the stages, which keep all columns, carry
    the figures along.  Null languages and sources are groups of their own,
    null texts count as empty, repeated rows as often as they occur, and an
    empty table gives no rows.  token_share is the part of its stage's tokens.
    """
    docs = stored(measured(docs, labels, tokenizer), "measured")
    found = []
    for number, (name, stage) in enumerate([("input", None), *stages]):
        if stage:
            docs = stored(stage(docs), "mixture-stage")
        found.append(docs.groupBy(F.lit(number).alias("stage_no"), F.lit(name).alias("stage"), "lang", "source").agg(
            F.count("*").alias("documents"), F.sum("_tokens").alias("tokens"), F.avg("_quality").alias("mean_quality")))
    groups = stored(reduce(DataFrame.unionByName, found), "mixture")
    totals = groups.groupBy("stage_no").agg(F.sum("tokens").alias("_all"))
    return groups.join(totals, "stage_no").withColumn("token_share", F.col("tokens") / F.col("_all")).drop("_all")
