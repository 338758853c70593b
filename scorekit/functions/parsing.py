"""Column expressions that read text-held numbers.

Everything here is a native Spark expression (no Python UDF), so it stays
inside whole-stage code generation.  Casts are guarded by a pattern because
Spark's own cast accepts forms such as ``'1d'`` or ``'Infinity'`` that the
modelling data must treat as junk.

Each expression is written once as Spark SQL text (the ``*_sql`` helpers)
and wrapped with ``F.expr``: a wide table has dozens of features, and one
parsed expression per feature keeps plan construction cheap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, NumericType, StructType

# Text that stands for "no value" in exported sample data.  'nan' is matched
# in any letter case on top of these.
MISSING_TOKENS = ("", "\\N", "$N", "NULL", "null", "None")

# Decimal or exponent number with an optional sign, e.g. '+1000', '1e-05'.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Base-ten integer with an optional sign, e.g. '+1000', '-3'.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

TRAINING_MISSING = -999.0
EXPERIMENT_DEFAULT = -1.0

NUMERIC = "numeric"
MISSING = "missing"
INVALID = "invalid"


def _lit(s: str) -> str:
    """A SQL string literal (backslashes and quotes escaped)."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _double(x: float) -> str:
    return f"CAST({float(x)!r} AS DOUBLE)"


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


_WS = "' \\t\\n\\r\\f'"


def trimmed_sql(c: str) -> str:
    return f"btrim({c}, {_WS})"


def decimal_sql(c: str) -> str:
    """Decimal text as a double, null when it is not a number."""
    t = trimmed_sql(c)
    return f"CASE WHEN {t} RLIKE {_lit(DECIMAL_PATTERN)} THEN try_cast({t} AS DOUBLE) END"


def empty_sql(c: str) -> str:
    t = trimmed_sql(c)
    return f"({c} IS NULL OR {t} = '' OR lower({t}) = 'nan')"


def missing_token_sql(c: str) -> str:
    t = trimmed_sql(c)
    toks = ", ".join(_lit(x) for x in MISSING_TOKENS)
    return f"({c} IS NULL OR {t} IN ({toks}) OR lower({t}) = 'nan')"


def _error_sql(c: str, what: str) -> str:
    return (f"raise_error(concat('cannot parse as {what}: ', "
            f"coalesce(CAST({c} AS STRING), '')))")


def string_to_double_sql(c: str, missing: float = TRAINING_MISSING,
                         on_error: str = "raise") -> str:
    bad = _error_sql(c, "double") if on_error == "raise" else "NULL"
    if on_error not in ("raise", "null"):
        raise ValueError("on_error must be 'raise' or 'null'")
    parsed = decimal_sql(c)
    return (f"CAST(CASE WHEN {empty_sql(c)} THEN {_double(missing)} "
            f"WHEN {parsed} IS NOT NULL THEN {parsed} ELSE {bad} END AS DOUBLE)")


def string_to_int_sql(c: str, missing: int = 0, on_error: str = "raise") -> str:
    if on_error not in ("raise", "null"):
        raise ValueError("on_error must be 'raise' or 'null'")
    bad = _error_sql(c, "int") if on_error == "raise" else "NULL"
    t = trimmed_sql(c)
    parsed = f"CASE WHEN {t} RLIKE {_lit(INTEGER_PATTERN)} THEN try_cast({t} AS INT) END"
    return (f"CAST(CASE WHEN {empty_sql(c)} THEN {int(missing)} "
            f"WHEN {parsed} IS NOT NULL THEN {parsed} ELSE {bad} END AS INT)")


def is_text_type(schema: StructType, name: str) -> bool:
    return not isinstance(schema[name].dataType, NumericType)


def value_sql(name: str, schema: StructType) -> str:
    """A feature cell as a double; null when missing, NaN or not a number."""
    c = quote(name)
    if is_text_type(schema, name):
        return decimal_sql(c)       # its pattern has no NaN
    v = f"CAST({c} AS DOUBLE)"
    return f"nanvl({v}, CAST(NULL AS DOUBLE))" if isinstance(schema[name].dataType, FractionalType) else v


def cast_with_default_sql(name: str, schema: StructType,
                          default: float = EXPERIMENT_DEFAULT) -> str:
    v = value_sql(name, schema)
    return (f"CASE WHEN abs({v}) < CAST('Infinity' AS DOUBLE) THEN {v} "
            f"ELSE {_double(default)} END")


def coerce_and_fill_sql(name: str, schema: StructType,
                        missing: float = TRAINING_MISSING) -> str:
    return f"coalesce({value_sql(name, schema)}, {_double(missing)})"


def cell_state_sql(name: str, schema: StructType) -> str:
    """``named_struct('value', double, 'state', string)`` of a feature cell."""
    c = quote(name)
    if is_text_type(schema, name):
        miss = missing_token_sql(c)
        parsed = decimal_sql(c)
        value = f"CASE WHEN NOT {miss} THEN nullif({parsed}, CAST('NaN' AS DOUBLE)) END"
        state = (f"CASE WHEN {miss} THEN '{MISSING}' WHEN {parsed} IS NOT NULL "
                 f"THEN '{NUMERIC}' ELSE '{INVALID}' END")
    else:
        value = f"nullif(CAST({c} AS DOUBLE), CAST('NaN' AS DOUBLE))"
        state = f"CASE WHEN {value} IS NULL THEN '{MISSING}' ELSE '{NUMERIC}' END"
    return f"named_struct('value', {value}, 'state', {state})"


def is_missing_sql(name: str, schema: StructType) -> str:
    """Whether a feature cell is missing, without reading its number."""
    c = quote(name)
    if is_text_type(schema, name):
        return missing_token_sql(c)
    return f"nullif(CAST({c} AS DOUBLE), CAST('NaN' AS DOUBLE)) IS NULL"


# -- Column forms ------------------------------------------------------------

def _name(c: Column | str) -> str:
    if isinstance(c, str):
        return quote(c)
    raise TypeError("pass a column name")


def trimmed(c: str) -> Column:
    """The text with surrounding white space removed."""
    return F.expr(trimmed_sql(_name(c)))


def is_missing_token(c: str) -> Column:
    """Null, a missing token, or nan in any case (after trimming)."""
    return F.expr(missing_token_sql(_name(c)))


def parse_decimal(c: str) -> Column:
    """Decimal text as a double, null when the text is not a number."""
    return F.expr(decimal_sql(_name(c)))


def string_to_double(c: str, missing: float = TRAINING_MISSING,
                     on_error: str = "raise") -> Column:
    """Null, empty or nan text gives ``missing``; other text is parsed.

    Text that is not a number raises by default; ``on_error='null'`` gives
    null instead.
    """
    return F.expr(string_to_double_sql(_name(c), missing, on_error))


def string_to_int(c: str, missing: int = 0, on_error: str = "raise") -> Column:
    """Null, empty or nan text gives ``missing``; integer text is parsed.

    A fraction, an exponent or other text raises by default;
    ``on_error='null'`` gives null instead.
    """
    return F.expr(string_to_int_sql(_name(c), missing, on_error))


def feature_value(name: str, schema: StructType) -> Column:
    """A feature cell as a double; null when missing or not a number."""
    return F.expr(value_sql(name, schema))


def cast_with_default(name: str, schema: StructType,
                      default: float = EXPERIMENT_DEFAULT) -> Column:
    """A feature as a finite double; null, junk, NaN or infinity gives ``default``."""
    return F.expr(cast_with_default_sql(name, schema, default))


def remap_zero_sql(expr: str, replacement: float = -0.1) -> str:
    return f"CASE WHEN ({expr}) = 0 THEN {_double(replacement)} ELSE ({expr}) END"


def remap_zero(c: str, replacement: float = -0.1) -> Column:
    """Exact zero (negative zero included) becomes ``replacement``."""
    return F.expr(remap_zero_sql(_name(c), replacement))


def coerce_and_fill(name: str, schema: StructType,
                    missing: float = TRAINING_MISSING) -> Column:
    """Training form of a feature: text parsed, anything missing is ``missing``."""
    return F.expr(coerce_and_fill_sql(name, schema, missing))


def cell_state(name: str, schema: StructType) -> Column:
    """Struct (value double, state string): 'numeric', 'missing' or 'invalid'."""
    return F.expr(cell_state_sql(name, schema))


def threshold_score(score: Column | str, threshold: float = 0.5) -> Column:
    """1 when the score is strictly above the threshold, 0 otherwise, null for null."""
    s = F.col(score) if isinstance(score, str) else score
    return (s > F.lit(float(threshold))).cast("int")
