"""Counts of the drift stream."""

from scorekit.streaming import drift


def test_each_cell_counts_once(spark):
    """Every row of either population counts in one bin of each feature."""
    rows = spark.createDataFrame([(0, 1.0, "5"), (0, 2.5, "x"), (1, 9.0, " 7 "), (1, None, ""), (1, float("nan"), "5"), (None, 1.0, "5")],
                                 "sample_split int, a double, b string")
    counts = drift.drift_counts(rows, {"a": [1.0, 3.0], "b": [5.0]})
    assert sorted(map(tuple, counts.collect())) == [
        ("a", 0, 0, 2), ("a", 1, 1, 0), ("a", 2, 1, 1),
        ("b", drift.NO_BIN, 0, 1), ("b", 0, 1, 1), ("b", 1, 1, 1)]
