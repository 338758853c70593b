import pytest
from pyspark.sql import functions as F

from scorekit.functions import parsing


def _one(spark, values, expr_fn):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr_fn("x")).collect()]


def test_string_to_double_tokens(spark):
    got = _one(spark, [None, "", "NaN", "7", " 500", "+1000", "1e-05", "nan"],
               lambda c: parsing.string_to_double(c, -999.0, "null"))
    assert got == [-999.0, -999.0, -999.0, 7.0, 500.0, 1000.0, 1e-05, -999.0]


def test_string_to_double_junk_is_null_or_error(spark):
    # made-up junk cells for the test
    got = _one(spark, ["abc", "1d", "0abc", "\\N", "NULL"],
               lambda c: parsing.string_to_double(c, -999.0, "null"))
    assert got == [None, None, None, None, None]
    with pytest.raises(Exception):
        _one(spark, ["abc"], lambda c: parsing.string_to_double(c))


def test_string_to_int(spark):
    got = _one(spark, [None, "", "NaN", "7", "+1000", " 500", "1.5", "1e-05"],
               lambda c: parsing.string_to_int(c, 0, "null"))
    assert got == [0, 0, 0, 7, 1000, 500, None, None]
    with pytest.raises(Exception):
        _one(spark, ["1.5"], lambda c: parsing.string_to_int(c))


def test_cell_state(spark):
    df = spark.createDataFrame([(v,) for v in ["", "\\N", "$N", "NULL", "null", "None", "NaN",
                                               "1e-05", "+1", "12x3", "1d", " 3 "]], "x string")
    rows = df.select(parsing.cell_state("x", df.schema).alias("c")).collect()
    states = [r["c"]["state"] for r in rows]
    assert states == ["missing"] * 7 + ["numeric", "numeric", "invalid", "invalid", "numeric"]
    assert rows[-1]["c"]["value"] == 3.0


def test_cast_with_default_and_remap_zero(spark):
    df = spark.createDataFrame([("0",), ("junk",), (None,), ("2.5",), ("-0",)], "x string")
    v = df.select(parsing.cast_with_default("x", df.schema).alias("v"))
    assert [r[0] for r in v.collect()] == [0.0, -1.0, -1.0, 2.5, -0.0]
    z = v.select(parsing.remap_zero("v").alias("z"))
    assert [r[0] for r in z.collect()] == [-0.1, -1.0, -1.0, 2.5, -0.1]


def test_threshold_is_strict(spark):
    df = spark.createDataFrame([(0.5,), (0.50001,), (None,)], "s double")
    assert [r[0] for r in df.select(parsing.threshold_score("s")).collect()] == [0, 1, None]


def test_only_fractions_are_tested_for_nan(spark):
    """Such tests make the code for wide tables longer than Java compiles."""
    df = spark.createDataFrame([(1, 1.5, "2"), (None, float("nan"), "nan"), (3, None, "1e5"), (4, float("inf"), None), (5, -0.0, "x")],
                               "whole int, part double, text string")
    sql = {c: parsing.value_sql(c, df.schema) for c in df.columns}
    assert [tuple(r) for r in df.selectExpr(*sql.values()).collect()] == [
        (1.0, 1.5, 2.0), (None, None, None), (3.0, None, 1e5), (4.0, float("inf"), None), (5.0, 0.0, None)]
    assert [c for c, x in sql.items() if "nan" in x.lower()] == ["part"]
