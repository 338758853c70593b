"""Reading the modelling tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorekit.operators import prepare
from scorekit.settings import JobSettings, read_settings


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def samples(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "order_samples")


def scored(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "scored_orders")


def whitelist(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    return prepare.whitelist_names(table(spark, folder, "feature_whitelist"))


def settings(spark: SparkSession, folder: str) -> JobSettings:
    return read_settings(table(spark, folder, "train_settings"))


def model_features(spark: SparkSession, folder: str, df: DataFrame | None = None) -> list[str]:
    """Whitelisted feature columns of the sample table, whitelist order."""
    df = df if df is not None else samples(spark, folder)
    return prepare.feature_list(whitelist(spark, folder), df.columns)
