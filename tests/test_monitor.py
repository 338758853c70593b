import datetime as dt

from pyspark.sql import functions as F

from scorekit.streaming import monitor

SCHEMA = "model_name string, dt date, score double, label int"


def test_a_batch_evaluates_only_the_days_it_touches(spark, tmp_path):
    day = lambda d: dt.date(2020, 5, d)
    arrivals = [[("a", day(1), 0.9, 1), ("a", day(1), 0.2, 0), ("a", day(2), 0.3, 1), ("b", day(2), 0.7, 0)],
                [("a", day(1), 0.9, 0), ("a", day(1), 0.1, 1), ("a", None, 0.1, 1), ("a", day(2), None, 1)]]     # late
    for rows in arrivals:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema(SCHEMA).parquet(str(tmp_path / "in"))
        monitor.start(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"), trigger_once=True).awaitTermination()
    days = spark.read.parquet(str(tmp_path / "out/days"))
    assert [tuple(r) for r in days.filter(F.col("batch") == days.agg(F.max("batch")).first()[0]).select("model_name", "dt").collect()] == [("a", day(1))]
    got = {(r["model_name"], r["dt"].day): tuple(r)[2:] for r in monitor.daily_report(spark, str(tmp_path / "out")).collect()}
    # on the 1st bad orders score 0.9 and 0.1, good ones 0.9 and 0.2
    assert got == {("a", 1): (4, 0.5, 0.375, 0.5), ("a", 2): (1, 1.0, None, 0.0), ("b", 2): (1, 0.0, None, 1.0)}
