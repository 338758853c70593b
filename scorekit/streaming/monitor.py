"""Daily model monitoring while scored rows arrive.

The stream keeps, per model, order day and distinct score, the number of
rows and of bad rows.  That histogram is exact state: rows that arrive days
late still update their own day, and the AUC of a day is computed from it
exactly, ties counting one half.  No watermark is set because every late
row must count; the state grows with the distinct scores per day.

A batch stores the counts that it changed under ``counts`` and evaluates only
the days that it touched, under ``days``.  Both have a folder for each batch,
which a batch that runs again after a failure replaces; the latest entry of a
score or a day holds.  Rows without a day are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorekit.operators import metrics

KEYS = ["model_name", "dt"]
COUNTS = ["n", "bad", "good", "flagged"]
REPORT = ["rows", "bad_rate", "auc", "flagged_rate"]
STORED_COUNTS = "model_name string, value double, n long, bad long, good long, flagged long, batch long, dt date"
STORED_DAYS = "model_name string, dt date, rows long, bad_rate double, auc double, flagged_rate double, batch long"


def daily_histogram(rows: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Streaming aggregation: ``(model_name, dt, value, n, bad, good, flagged)``."""
    s = metrics.labelled(rows).filter(F.col("dt").isNotNull())
    y = F.col("label")
    return (s.groupBy(*KEYS, F.col("score").alias("value"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.when(y == 1, 1).otherwise(0)).cast("long").alias("bad"),
                 F.sum(F.when(y == 0, 1).otherwise(0)).cast("long").alias("good"),
                 F.sum(F.when(F.col("score") > threshold, 1).otherwise(0)).cast("long")
                 .alias("flagged")))


def _latest(stored: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    return stored.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_v")).select(*keys, "_v.*")


def evaluate_days(hist: DataFrame) -> DataFrame:
    """rows, bad rate, AUC and flagged share per model and day."""
    auc = metrics.auc_from_histogram(hist.drop("flagged"), KEYS)
    flagged = hist.groupBy(*KEYS).agg(F.sum("flagged").alias("_f"))
    return (auc.join(flagged, KEYS)
            .select(*KEYS, F.col("rows").cast("long"),
                    (F.col("bad") / F.col("rows")).alias("bad_rate"), "auc",
                    (F.col("_f") / F.col("rows")).alias("flagged_rate")))


def start(rows: DataFrame, out_path: str, checkpoint: str,
          trigger_once: bool = False) -> StreamingQuery:
    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # one folder a day, so that only the touched days are read again
        batch.repartition("dt").write.mode("overwrite").partitionBy("dt").parquet(f"{out_path}/counts/batch={batch_id}")
        counts = spark.read.schema(STORED_COUNTS).parquet(f"{out_path}/counts")
        touched = [r["dt"] for r in counts.filter(F.col("batch") == batch_id).select("dt").distinct().collect()]
        hist = _latest(counts.filter(F.col("dt").isin(touched)), [*KEYS, "value"], COUNTS)
        evaluate_days(hist).write.mode("overwrite").parquet(f"{out_path}/days/batch={batch_id}")

    w = (daily_histogram(rows).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(publish))
    if trigger_once:
        w = w.trigger(availableNow=True)
    return w.start()


def daily_report(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest evaluation of every model and day."""
    return _latest(spark.read.schema(STORED_DAYS).parquet(f"{out_path}/days"), KEYS, REPORT)
