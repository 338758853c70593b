"""Shared steps of the text operators: tables, stored intermediates, row numbers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.session import scratch_path, ship_package


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables; makes this package importable
    by the Python workers that will read it."""
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read
    it back.  Later steps start from the files, which outlive lost executors."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``; null ids count as 0.
    Splits documents into fixed parts, e.g. for held-out rows."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % modulus, F.lit(0)).cast("int")


def row_numbers() -> Iterator[int]:
    """Numbers that are unique over all tasks of a stage and the same when a
    task runs again."""
    start = TaskContext.get().partitionId() << 40
    while True:
        yield start
        start += 1


def texts_of(column) -> list[str]:
    """The strings of a pandas column, null as the empty string."""
    return [x if isinstance(x, str) else "" for x in column]


def popcounts(x: np.ndarray) -> np.ndarray:
    return np.bitwise_count(x).astype(np.int64)
