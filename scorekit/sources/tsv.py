"""Tab-separated sample exports: parsing raw lines, and writing TSV folders.

Raw exports arrive as lines ``(path, line_no, line)``.  Parsing uses a
declared schema, never inference: each field is checked against its type
with a pattern and a ``try_`` cast, and a line that does not parse is
quarantined with its reason instead of failing the job or turning into
silent nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

from scorekit.functions import parsing
from scorekit.session import scratch_path

# The columns of a sample export, in header order, with their types.
EXPORT_COLUMNS = [
    ("order_id", "bigint"), ("ab_order", "int"), ("driver_id", "bigint"), ("user_id", "bigint"),
    ("dt", "date"), ("label", "int"), ("order_distance", "double"), ("order_type", "int"),
    ("is_prepaid", "int"), ("total_price_fen", "double"), ("tips_price_fen", "double"),
    ("driver_age", "double"), ("driver_complete_rate", "double"),
    ("user_completed_rate2", "double"), ("city_id", "string"), ("create_hour", "int"),
]
EXPORT_HEADER = "\t".join(c for c, _ in EXPORT_COLUMNS)
_TYPES = {"bigint": LongType(), "int": IntegerType(), "double": DoubleType(),
          "date": DateType(), "string": StringType()}
EXPORT_SCHEMA = StructType([StructField(c, _TYPES[t]) for c, t in EXPORT_COLUMNS])
REQUIRED = ("order_id", "dt")
NULL_TOKENS = ("", "\\N", "NULL", "null")
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Written nulls: the usual Hive token, so an empty text stays an empty text.
NULL_VALUE = "\\N"


class BadHeaderError(ValueError):
    pass


def _lit(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _field_sql(i: int, ctype: str) -> tuple[str, str]:
    """(value expression, bad-field condition) for field ``i``."""
    f = f"get(_f, {i})"
    is_null = f"({f} IN ({', '.join(_lit(t) for t in NULL_TOKENS)}))"
    if ctype in ("bigint", "int"):
        ok = f"({f} RLIKE {_lit(parsing.INTEGER_PATTERN)} AND try_cast({f} AS {ctype.upper()}) IS NOT NULL)"
        val = f"CASE WHEN NOT {is_null} AND {ok} THEN try_cast({f} AS {ctype.upper()}) END"
    elif ctype == "double":
        ok = f"({f} RLIKE {_lit(parsing.DECIMAL_PATTERN)} AND try_cast({f} AS DOUBLE) IS NOT NULL)"
        val = f"CASE WHEN NOT {is_null} AND {ok} THEN try_cast({f} AS DOUBLE) END"
    elif ctype == "date":
        ok = f"({f} RLIKE {_lit(DATE_PATTERN)} AND try_to_date({f}, 'yyyy-MM-dd') IS NOT NULL)"
        val = f"CASE WHEN NOT {is_null} AND {ok} THEN try_to_date({f}, 'yyyy-MM-dd') END"
    else:
        ok = "true"
        val = f"CASE WHEN NOT {is_null} THEN {f} END"
    return val, f"(NOT {is_null} AND NOT {ok})"


def clean_lines(lines: DataFrame) -> DataFrame:
    """Lines without a trailing carriage return or a leading byte-order mark."""
    return lines.withColumn(
        "_clean", F.regexp_replace(F.regexp_replace("line", "\r$", ""), "^\ufeff", ""))


def check_headers(lines: DataFrame, header: str = EXPORT_HEADER) -> None:
    """Fail if any file's first non-empty line is not the header."""
    firsts = (clean_lines(lines).filter(F.col("_clean") != "")
              .groupBy("path").agg(F.min_by("_clean", "line_no").alias("first")))
    bad = firsts.filter(F.col("first") != header).select("path").orderBy("path").collect()
    if bad:
        raise BadHeaderError("files without the export header: " +
                             ", ".join(r["path"] for r in bad))


def parse_lines(lines: DataFrame, columns=EXPORT_COLUMNS) -> DataFrame:
    """Every data line with its parsed fields and ``_reasons`` (empty when
    the line is good).  Empty lines and header lines are dropped.

    Fields are split once; each field's value and its bad-field flag are
    separate columns, so the reason list only refers to plain columns."""
    header = "\t".join(c for c, _ in columns)
    c = clean_lines(lines).filter((F.col("_clean") != "") & (F.col("_clean") != header))
    n = len(columns)
    split = c.selectExpr("path", "line_no", "line", "split(_clean, '\t', -1) AS _f")
    split = split.selectExpr("*", "size(_f) AS _nf")
    exprs = []
    for i, (name, ctype) in enumerate(columns):
        val, bad = _field_sql(i, ctype)
        exprs.append(f"CASE WHEN _nf = {n} THEN {val} END AS {name}")
        exprs.append(f"(_nf = {n} AND {bad}) AS _bad_{i}")
    typed = split.selectExpr("path", "line_no", "line", "_nf", *exprs)
    any_bad = " OR ".join(f"_bad_{i}" for i in range(n))
    items = [f"CASE WHEN _nf <> {n} THEN concat('expected {n} fields, found ', _nf) END"]
    items += [f"CASE WHEN _bad_{i} THEN 'bad {name}' END" for i, (name, _) in enumerate(columns)]
    items += [f"CASE WHEN _nf = {n} AND NOT ({any_bad}) AND {name} IS NULL THEN 'missing {name}' END"
              for name in REQUIRED]
    reasons = f"filter(array({', '.join(items)}), x -> x IS NOT NULL)"
    names = [c for c, _ in columns]
    return typed.selectExpr("path", "line_no", "line", *names, f"{reasons} AS _reasons")


def good_rows(parsed: DataFrame, columns=EXPORT_COLUMNS) -> DataFrame:
    return parsed.filter(F.size("_reasons") == 0).select(*[c for c, _ in columns], "path", "line_no")


def quarantined(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.size("_reasons") > 0).select(
        "path", "line_no", "line", F.array_join("_reasons", "; ").alias("reason"))


def load_lines(lines: DataFrame, quarantine: str) -> DataFrame:
    """Check the headers, parse every line once into a stored table, write the
    bad lines with their reasons to ``quarantine`` and return the good rows."""
    check_headers(lines)
    spark = lines.sparkSession
    parsed = parse_lines(lines)
    path = scratch_path(spark, "parsed-lines")
    parsed.write.parquet(path)
    parsed = spark.read.schema(parsed.schema).parquet(path)
    quarantined(parsed).write.mode("overwrite").parquet(quarantine)
    return good_rows(parsed)


# -- writing -----------------------------------------------------------------

def _writer(df: DataFrame):
    return (df.write.option("sep", "\t").option("header", True)
            .option("nullValue", NULL_VALUE).option("emptyValue", '""').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("dateFormat", "yyyy-MM-dd"))


def _one_line(df: DataFrame, keep: list[str]) -> DataFrame:
    """Text columns with backslashes doubled and line breaks as \\n and \\r, so
    that a row is one line and no text looks like the null token."""
    return df.withColumns({
        f.name: F.replace(F.replace(F.replace(f.name, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))
        for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in keep})


def _as_written(df: DataFrame, keep: list[str]) -> DataFrame:
    """Undo ``_one_line``: what doubled backslashes separate holds no others
    than those of line breaks."""
    def text(name):
        parts = F.transform(F.split(name, r"\\\\", -1), lambda x: F.replace(
            F.replace(x, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
        return F.array_join(parts, "\\")
    return df.withColumns({f.name: text(f.name) for f in df.schema.fields
                           if isinstance(f.dataType, StringType) and f.name not in keep})


def _reader(spark, schema: StructType):
    return (spark.read.schema(schema).option("sep", "\t").option("header", True)
            .option("nullValue", NULL_VALUE).option("emptyValue", "").option("escape", '"')
            .option("dateFormat", "yyyy-MM-dd").option("mode", "FAILFAST"))


def write_tsv(df: DataFrame, path: str, num_files: int = 200, by: list[str] | None = None) -> None:
    """Overwrite ``path`` with ``num_files`` tab-separated files, each with a
    header (optionally hash-partitioned by ``by`` first)."""
    df = _one_line(df, [])
    out = df.repartition(num_files, *by) if by else df.repartition(num_files)
    _writer(out).mode("overwrite").csv(path)


def spread(df: DataFrame, ways: int | None = None):
    """A deterministic salt so one hot partition value (a busy day) is written
    by up to ``ways`` tasks (by default the session's shuffle partitions)."""
    ways = ways or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return F.pmod(F.xxhash64(*df.columns), F.lit(ways))


def write_tsv_partitioned(df: DataFrame, path: str, partition_cols: list[str],
                          replace: str = "all") -> None:
    """Write once, one sub-folder per value of ``partition_cols``.

    ``replace='all'`` replaces the folder; ``replace='partitions'`` replaces
    only the partitions present in ``df`` and leaves the others intact, so a
    rerun of the same batch gives the same folder.
    """
    mode = "dynamic" if replace == "partitions" else "static"
    df = _one_line(df, partition_cols)
    out = df.repartition(*partition_cols, spread(df))
    (_writer(out).option("partitionOverwriteMode", mode).partitionBy(*partition_cols)
     .mode("overwrite").csv(path))


def read_tsv(spark, path: str, schema: StructType, partition_cols: tuple[str, ...] = ()) -> DataFrame:
    """Read a TSV folder written by this module with a declared schema
    (partition columns included in ``schema`` come from folder names)."""
    return _as_written(_reader(spark, schema).csv(path).select(*schema.fieldNames()), list(partition_cols))
