"""Catalog tables and Parquet result tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorekit.sources import tsv


def register_parquet(spark: SparkSession, name: str, path: str) -> str:
    """Expose a Parquet folder as a catalog table (no data is copied) and
    return the table's name: ``name`` with a mark of the path, so that folders
    registered under one name stay apart."""
    full = f"{name}_{hashlib.md5(path.encode()).hexdigest()[:12]}"
    if not spark.catalog.tableExists(full):
        spark.catalog.createTable(full, path=path, source="parquet")
    return full


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table by name, as an identifier (never pasted into SQL text);
    an unknown name raises."""
    return spark.table(name)


def write_table(df: DataFrame, path: str, partition_cols: list[str] | None = None,
                replace: str = "all") -> DataFrame:
    """Write Parquet, replacing the table (or only the partitions written),
    and read it back."""
    w = df.write.mode("overwrite")
    if partition_cols:
        w = w.option("partitionOverwriteMode",
                     "dynamic" if replace == "partitions" else "static").partitionBy(*partition_cols)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def ingest_exports(lines: DataFrame, target: str, quarantine: str) -> None:
    """Parse export lines and write good rows into a dt-partitioned Parquet
    table, replacing only the days present in this load."""
    good = tsv.load_lines(lines, quarantine).drop("path", "line_no")
    (good.repartition("dt", tsv.spread(good)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(target))


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_feature_report(screen, out: str) -> DataFrame:
    """Write the screened-out features, the bin report and the summary of a
    screened sample; return the summary read back."""
    an = screen.analysis()
    (screen.screen.filter(~F.col("kept")).select("feature_name", "invalid_cells")
     .write.mode("overwrite").parquet(f"{out}/screened_out"))
    an.bin_report().withColumnRenamed("feature", "feature_name") \
        .write.mode("overwrite").parquet(f"{out}/bin_report")
    an.summary().withColumnRenamed("feature", "feature_name") \
        .write.mode("overwrite").parquet(f"{out}/summary")
    an.unpersist()
    return screen.hist.sparkSession.read.parquet(f"{out}/summary")


def write_drift_report(screen, out: str) -> DataFrame:
    """Write the screened-out features and the PSI table; return PSI read back."""
    da = screen.drift()
    (screen.screen.filter(~F.col("kept")).select("feature_name", "invalid_cells")
     .write.mode("overwrite").parquet(f"{out}/screened_out"))
    da.psi().withColumnRenamed("feature", "feature_name") \
        .write.mode("overwrite").parquet(f"{out}/psi")
    da.unpersist()
    return screen.hist.sparkSession.read.parquet(f"{out}/psi")
