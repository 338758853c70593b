"""One current score per order while deliveries arrive.

An order may be delivered again with other values, in any order of arrival.
The state keeps each order's delivery with the latest ``loaded_at``, so neither
late nor repeated deliveries change the result, however the rows are split
into batches.  No watermark is set, because a correction may come at any time;
the state has one small row per order.

Each batch writes the orders it touched to a folder of its own, which a batch
that runs again after a failure replaces.  The latest delivery of an order in
the stored table is its current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorekit.operators import trees

CURRENT = "order_id long, loaded_at timestamp, dt date, label int, score double"


def _latest(rows: DataFrame) -> DataFrame:
    """Each order's row with the latest ``loaded_at``."""
    return (rows.groupBy("order_id").agg(F.max(F.struct("loaded_at", "dt", "label", "score")).alias("_last"))
            .select("order_id", "_last.*"))


def start(rows: DataFrame, model: trees.TreeModel, out_path: str, checkpoint: str) -> StreamingQuery:
    """Score the stream ``rows`` and keep ``out_path`` current; a broken model
    is an error before anything is read."""
    model.validate()
    scored = trees.score_column(rows.select("order_id", "loaded_at", "dt", "label", *model.used_features()), model)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    return (_latest(scored).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(publish).start())


def current_scores(spark: SparkSession, out_path: str) -> DataFrame:
    """(order_id, loaded_at, dt, label, score): one row per order."""
    return _latest(spark.read.schema(CURRENT).parquet(out_path))
