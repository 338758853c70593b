"""Jobs that read exports and catalog tables, and write result tables.

Each takes ``(spark, folder)``; written outputs go to fresh folders under
the shared ``spark.checkpoint.dir`` and are read back as the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.plans import feature_jobs, inputs
from scorekit.session import scratch_path
from scorekit.sources import tables, tsv


def read_sample_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the raw exports; bad lines are written to a quarantine
    table with their reasons."""
    lines = inputs.table(spark, folder, "sample_lines")
    return tsv.load_lines(lines, scratch_path(spark, "quarantine"))


def ingest_sample_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Load the exports into a day-partitioned table, replacing only the days
    loaded; loading the same lines twice leaves the table unchanged."""
    target = scratch_path(spark, "samples-by-day")
    lines = inputs.table(spark, folder, "sample_lines")
    tables.ingest_exports(lines, target, scratch_path(spark, "quarantine"))
    return tables.read_partitioned(spark, target, tsv.EXPORT_SCHEMA)


def read_sample_table(spark: SparkSession, folder: str, name: str = "order_samples") -> DataFrame:
    """The sample table scanned from the catalog by name."""
    return tables.read_table(spark, tables.register_parquet(
        spark, name, f"{folder.rstrip('/')}/order_samples.parquet"))


SCORED_SCHEMA = ("order_id bigint, model_name string, split string, score double, label int, "
                 "dt date, order_vehicle_id int, create_hour int, order_type int, city_id string")


def write_scored_tsv(spark: SparkSession, folder: str, num_files: int = 200) -> DataFrame:
    """Scored rows written as TSV files with headers, read back unchanged."""
    from pyspark.sql.types import StructType
    df = inputs.scored(spark, folder)
    out = scratch_path(spark, "scored-tsv")
    tsv.write_tsv(df, out, num_files)
    return tsv.read_tsv(spark, out, StructType.fromDDL(SCORED_SCHEMA))


def write_scored_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Scored rows written once as TSV, one folder per order day, read back."""
    from pyspark.sql.types import StructType
    df = inputs.scored(spark, folder)
    out = scratch_path(spark, "scored-by-day")
    tsv.write_tsv_partitioned(df, out, ["dt"])
    return tsv.read_tsv(spark, out, StructType.fromDDL(SCORED_SCHEMA), ("dt",))


def write_feature_report(spark: SparkSession, folder: str) -> DataFrame:
    """The screening job: check the label, screen features, write the
    screened-out list, the bin report and the summary; return the summary
    read back."""
    out = scratch_path(spark, "feature-report")
    return tables.write_feature_report(feature_jobs.sample_screen(spark, folder), out)


def drift_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """The drift job: screen, compute PSI between the periods, write the
    screened-out list and the PSI table; return the PSI table read back."""
    out = scratch_path(spark, "drift-report")
    screen = feature_jobs.sample_screen(spark, folder, with_labels=False, with_split=True)
    return tables.write_drift_report(screen, out)
