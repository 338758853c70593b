from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorekit.sources import tsv

HEADER = tsv.EXPORT_HEADER


def _lines(spark, rows):
    return spark.createDataFrame(rows, "path string, line_no long, line string")


def test_parse_and_quarantine(spark):
    # made-up export lines, including broken ones
    good = "\t".join(["1", "0", "7", "5", "2020-05-01", "1", "3.5", "1", "1", "3400", "\\N",
                      "40", "0.9", "0.8", "310", "14"])
    bad_type = good.replace("3.5", "3.5x")
    short = "\t".join(["2", "0", "7"])
    no_id = "\t".join([""] + good.split("\t")[1:])
    rows = [("a", 1, "﻿" + HEADER + "\r"), ("a", 2, good + "\r"), ("a", 3, ""),
            ("a", 4, bad_type), ("a", 5, short), ("a", 6, HEADER), ("a", 7, no_id), ("a", 8, good)]
    lines = _lines(spark, rows)
    tsv.check_headers(lines)
    parsed = tsv.parse_lines(lines)
    ok = tsv.good_rows(parsed).collect()
    assert [r["line_no"] for r in ok] == [2, 8]
    assert ok[0]["tips_price_fen"] is None and ok[0]["order_distance"] == 3.5
    q = {r["line_no"]: r["reason"] for r in tsv.quarantined(parsed).collect()}
    assert set(q) == {4, 5, 7}
    assert "order_distance" in q[4] and "fields" in q[5] and "order_id" in q[7]


def test_header_check_fails(spark):
    lines = _lines(spark, [("b", 1, "not a header"), ("b", 2, "x")])
    try:
        tsv.check_headers(lines)
        raise AssertionError("a file without the header must fail")
    except tsv.BadHeaderError:
        pass


SCHEMA = "order_id bigint, model_name string, score double, city_id string, dt date"


def _scored(spark):
    import datetime as d
    return spark.createDataFrame([
        (1, "a", 0.5, "310", d.date(2020, 5, 1)), (1, "a", 0.5, "310", d.date(2020, 5, 1)),
        (2, "a", None, "", d.date(2020, 5, 2)), (3, "b", 0.1234567890123, None, d.date(2020, 5, 2))],
        SCHEMA)


def test_tsv_round_trip(spark, tmp_path):
    df = _scored(spark)
    out = str(tmp_path / "t")
    tsv.write_tsv(df, out, 3)
    back = tsv.read_tsv(spark, out, StructType.fromDDL(SCHEMA))
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_partition_overwrite_keeps_other_days(spark, tmp_path):
    df = _scored(spark)
    out = str(tmp_path / "p")
    tsv.write_tsv_partitioned(df.filter(F.col("model_name") == "a"), out, ["dt"])
    batch = df.filter(F.col("model_name") == "b")
    for _ in range(2):
        tsv.write_tsv_partitioned(batch, out, ["dt"], replace="partitions")
    back = tsv.read_tsv(spark, out, StructType.fromDDL(SCHEMA))
    rows = sorted((r["order_id"], str(r["dt"])) for r in back.collect())
    assert rows == [(1, "2020-05-01"), (1, "2020-05-01"), (3, "2020-05-02")]
