"""Column classification and per-value expressions shared by every operator.

Physical kinds follow the Spark type; semantic types (see
``readykit.operators.profile.infer_types``) follow the values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGRAL = "integral"
FLOATING = "floating"
DECIMAL = "decimal"
BOOLEAN = "boolean"
STRING = "string"
DATETIME = "datetime"
NESTED = "nested"
OTHER = "other"

NUMERIC_KINDS = (INTEGRAL, FLOATING, DECIMAL)


@dataclass(frozen=True)
class ColumnInfo:
    name: str
    position: int  # 1-based place in the table
    dtype: str  # Spark's simple type name, e.g. 'double', 'array<string>'
    kind: str

    @property
    def is_numeric(self) -> bool:
        return self.kind in NUMERIC_KINDS


def kind_of(data_type: T.DataType) -> str:
    if isinstance(data_type, T.BooleanType):
        return BOOLEAN
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return INTEGRAL
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return FLOATING
    if isinstance(data_type, T.DecimalType):
        return DECIMAL
    if isinstance(data_type, (T.StringType, T.VarcharType, T.CharType)):
        return STRING
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return DATETIME
    if isinstance(data_type, (T.ArrayType, T.MapType, T.StructType)):
        return NESTED
    return OTHER


def column_infos(df: DataFrame) -> list[ColumnInfo]:
    return [
        ColumnInfo(f.name, i + 1, f.dataType.simpleString(), kind_of(f.dataType))
        for i, f in enumerate(df.schema.fields)
    ]


def col(name: str) -> Column:
    """A column reference that is safe for names with spaces or dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_missing(info: ColumnInfo) -> Column:
    """True where a value is missing: NULL, or NaN in a float or double column."""
    c = col(info.name)
    if info.kind == FLOATING:
        return c.isNull() | F.isnan(c)
    return c.isNull()


def numeric_value(info: ColumnInfo) -> Column:
    """The value as a double (NaN already turned into NULL), for numeric columns."""
    return col(info.name).cast("double")


def value_text(info: ColumnInfo) -> Column:
    """The value as text, as profiles report it.

    Integers in decimal digits, booleans as 'true'/'false', timestamps as
    'YYYY-MM-DD HH:MM:SS[.fraction]', lists and other nested values as
    JSON without spaces, strings unchanged.  Floating values are keyed on
    their double value, with -0.0 folded into 0.0 so that equal numbers
    are one value.
    """
    c = col(info.name)
    if info.kind == FLOATING:
        return (c.cast("double") + F.lit(0.0)).cast("string")
    if info.kind == NESTED:
        return F.to_json(c)
    if info.dtype == "timestamp":
        # rendered as UTC wall-clock time whatever the session time zone is
        return F.to_utc_timestamp(c, F.current_timezone()).cast("string")
    return c.cast("string")


#: Longest text, in characters, that a frequency table holds as it is.
WHOLE_TEXT = 80
#: Characters that stay readable of a longer one; with the digest it is longer than WHOLE_TEXT, so no short text equals it.
TEXT_HEAD = 32


def value_key(text: Column) -> Column:
    """A value's text if it is short, else its beginning and its SHA-256 digest.

    Different texts have different keys, and a key never takes more than 96
    characters, so counting values moves and stores no long text.
    """
    return F.when(F.length(text) > WHOLE_TEXT, F.concat(F.substring(text, 1, TEXT_HEAD), F.sha2(text, 256))).otherwise(text)


def timestamp_from_text(text: Column) -> Column:
    """Inverse of ``value_text`` for timestamp columns."""
    return F.from_utc_timestamp(text.cast("timestamp"), F.current_timezone())


def round_half_up(c: Column, places: int) -> Column:
    """Round to ``places`` decimals, half away from zero; infinities pass through."""
    return F.round(c, places)


def finite_or_null(c: Column) -> Column:
    """NaN becomes NULL; infinities stay."""
    return F.when(~F.isnan(c), c)
