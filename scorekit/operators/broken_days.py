"""Days on which columns of the sample table failed to load.

Each day is compared with all other days: a feature that is suddenly missing,
or labels that suddenly hold no bad orders.  The table is reduced to one row
a day in a single pass; everything after that is as small as the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorekit.functions import parsing

LABEL = "label"


def daily_counts(df: DataFrame, features: list[str]) -> DataFrame:
    """``dt, column_name, hits, rows``: missing cells of each feature by day;
    for the label, bad orders among the labelled ones."""
    flags = df.selectExpr("dt", LABEL, *[f"{parsing.is_missing_sql(f, df.schema)} AS _m{i}" for i, f in enumerate(features)])
    daily = flags.groupBy("dt").agg(
        F.count("*").alias("_rows"), F.count_if(F.col(LABEL).isin(0, 1)).alias("_labelled"), F.count_if(F.col(LABEL) == 1).alias("_bad"),
        *[F.count_if(F.col(f"_m{i}")).alias(f"_m{i}") for i in range(len(features))])

    def entry(name, hits, rows):
        return F.struct(F.lit(name).alias("column_name"), F.col(hits).alias("hits"), F.col(rows).alias("rows"))
    return daily.select("dt", F.inline(F.array(entry(LABEL, "_bad", "_labelled"), *[entry(f, f"_m{i}", "_rows") for i, f in enumerate(features)])))


def broken_days(df: DataFrame, features: list[str], more_missing: float = 0.5,
                label_rows: int = 50, fewer_bad: float = 0.1) -> DataFrame:
    """``dt, column_name, day_value, usual_value`` for every faulty column.

    A feature is faulty on a day if its share of missing cells is at least
    ``more_missing`` above that of the other days.  Labels are if at least
    ``label_rows`` orders have one and their bad rate is below ``fewer_bad``
    of the other days'.  Without other days nothing is.
    """
    all_days = Window.partitionBy("column_name")        # one row a day
    shares = daily_counts(df, features).select(
        "dt", "column_name", "rows", F.try_divide("hits", "rows").alias("day_value"),
        F.try_divide(F.sum("hits").over(all_days) - F.col("hits"), F.sum("rows").over(all_days) - F.col("rows")).alias("usual_value"))
    day, usual = F.col("day_value"), F.col("usual_value")
    faulty = F.when(F.col("column_name") == LABEL, (F.col("rows") >= label_rows) & (day < usual * fewer_bad)).otherwise(day - usual >= more_missing)
    return shares.filter(faulty).drop("rows")
