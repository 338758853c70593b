"""Track records: what was known about a shipper or driver when a day began.

An order is delivered several times, each delivery replacing the one before.
So a delivery is an order's known state from the day after it was loaded up
to the day on which the next one was.  It counts on the days of that span
that also lie within the look-back after the order's own day.  A span adds
its order on its first day and takes it back after its last; a running sum
over days then gives every day's record.  No order is compared with another,
and a party has one row a day however many orders it places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorekit.session import cut_lineage

COUNTS = {"orders": "1", "labelled": "label IN (0, 1)", "bad": "label = 1",
          "prepaid_labelled": "label IN (0, 1) AND is_prepaid = 1", "prepaid_bad": "label = 1 AND is_prepaid = 1"}


def _utc_day(time: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def known_spans(deliveries: DataFrame, days: int = 30) -> DataFrame:
    """Add ``_first`` and ``_last``, the days on which a delivery belongs to the
    history of later orders (none if the first is after the last)."""
    following = F.lead("loaded_at").over(Window.partitionBy("order_id").orderBy("loaded_at"))
    return (deliveries.withColumn("_next", following)
            .withColumn("_first", F.date_add(F.greatest(_utc_day(F.col("loaded_at")), F.col("dt")), 1))
            .withColumn("_last", F.least(_utc_day(F.col("_next")), F.date_add("dt", days))).drop("_next"))


def daily_record(spans: DataFrame, party: str, prefix: str, suffix: str) -> DataFrame:
    """(party, dt, orders, bad rate, bad rate of prepaid orders) for every day
    on which the party has an order."""
    def change(day: Column, sign: int) -> Column:
        return F.struct(day.alias("dt"), *[(F.coalesce(F.expr(c).cast("long"), F.lit(0)) * sign).alias(n) for n, c in COUNTS.items()])
    asked = change(F.col("dt"), 0)
    changes = F.when(F.col("_first") <= F.col("_last"), F.array(
        change(F.col("_first"), 1), change(F.date_add("_last", 1), -1), asked)).otherwise(F.array(asked))
    daily = (spans.filter(F.col(party).isNotNull()).select(party, F.inline(changes))
             .groupBy(party, "dt").agg(*[F.sum(n).alias(n) for n in COUNTS]))
    so_far = Window.partitionBy(party).orderBy("dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = {n: F.sum(n).over(so_far) for n in COUNTS}
    return daily.select(party, "dt", known["orders"].alias(f"{prefix}_orders{suffix}"),
                        F.try_divide(known["bad"], known["labelled"]).alias(f"{prefix}_bad_rate{suffix}"),
                        F.try_divide(known["prepaid_bad"], known["prepaid_labelled"]).alias(f"{prefix}_prepaid_bad_rate{suffix}"))


def add_history(samples: DataFrame, days: int = 30) -> DataFrame:
    """One row per ``order_id`` and ``loaded_at`` with the records of its
    ``user_id`` and ``driver_id`` over the ``days`` before its day ``dt``.

    Copies count once.  A record without orders has the count 0 and null
    rates; a row without a driver has null in all of the driver's columns.
    """
    deliveries = cut_lineage(samples.select("order_id", "loaded_at", "dt", "user_id", "driver_id", "label", "is_prepaid")
                             .repartition("order_id").dropDuplicates(["order_id", "loaded_at"]))
    spans, out = known_spans(deliveries, days), deliveries.select("order_id", "loaded_at", "dt", "user_id", "driver_id")
    for party, prefix in (("user_id", "user"), ("driver_id", "driver")):
        out = out.join(daily_record(spans, party, prefix, f"_{days}d"), [party, "dt"], "left")
    return out.drop("dt", "user_id", "driver_id")
