"""Raw CSV exports stored as lines, parsed and typed with Spark expressions.

A table of (file_name, line_no, line) holds many CSV files at once.  Each
line is split at the commas outside quoted fields in one pass,
quotes are removed and doubled quotes restored, and the usual
missing-value tokens become NULL.  Every file keeps its own header and its
own inferred types; a file with a line longer than its header is set aside
as rejected instead of failing the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Field texts read as missing, as a header-and-guess CSV reader does by default.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]
BOOLEAN_TOKENS = ["True", "TRUE", "true", "False", "FALSE", "false"]
TRUE_TOKENS = ["True", "TRUE", "true"]

# A field in double quotes, in which a quote is doubled; the possessive repeats never go back.
_QUOTED = '"([^"]*+(?:""[^"]*+)*+)"'
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _unquote(field):
    """Remove enclosing double quotes and turn doubled quotes into one."""
    inner = F.regexp_extract(field, f"^{_QUOTED}$", 1)
    return F.when(field.rlike(f"^{_QUOTED}$"), F.regexp_replace(inner, '""', '"')).otherwise(field)


def _split_fields(line):
    """Split at the commas outside quoted fields.  A quote elsewhere than at both ends of a field is plain text."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_QUOTED}|[^,]*),"), F.lit(1))


def split_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, fields): each line split into its field texts."""
    return lines.select(
        "file_name", "line_no",
        F.transform(_split_fields(F.col("line")), _unquote).alias("fields"),
    )


def dataset_name(file_name):
    """The file stem: the name without folders and without '.csv'."""
    base = F.regexp_extract(file_name, r"([^/]*)$", 1)
    return F.regexp_replace(base, r"\.csv$", "")


def file_status(split: DataFrame) -> DataFrame:
    """Per file: header fields, number of data lines, and whether it is rejected
    (a data line with more fields than the header)."""
    header = split.where(F.col("line_no") == 1).select("file_name", F.col("fields").alias("header"))
    widths = split.where(F.col("line_no") > 1).groupBy("file_name").agg(
        F.max(F.size("fields")).alias("_widest"), F.count(F.lit(1)).alias("n_lines"))
    files = split.select("file_name").distinct()
    return (
        files.join(header, "file_name", "left").join(widths, "file_name", "left")
        .select(
            "file_name", "header",
            F.coalesce(F.col("n_lines"), F.lit(0)).cast("long").alias("n_lines"),
            (F.coalesce(F.col("_widest"), F.lit(0)) > F.coalesce(F.size("header"), F.lit(0))).alias("rejected"),
        )
    )


def csv_cells(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cells, status): one row per accepted file, data line and header field,
    with missing tokens as NULL; and the per-file status table."""
    split = split_lines(lines)
    status = file_status(split)
    accepted = status.where(~F.col("rejected")).select("file_name", "header")
    data = split.where(F.col("line_no") > 1).join(accepted, "file_name")
    cells = data.select(
        "file_name", "line_no", "header", "fields",
        F.posexplode("header").alias("_pos", "column_name"),
    ).select(
        "file_name", "line_no",
        (F.col("_pos") + 1).cast("int").alias("column_position"),
        "column_name",
        F.try_element_at(F.col("fields"), F.col("_pos") + 1).alias("_raw"),
    )
    value = F.when(F.col("_raw").isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(F.col("_raw"))
    return cells.select("file_name", "line_no", "column_position", "column_name", value.alias("value")), status


def column_types(cells: DataFrame) -> DataFrame:
    """Per (file_name, column_position): the type a header-and-guess reader infers.

    bigint when nothing is missing and every value is an integer within 64
    bits; double when every value is a decimal number (also with gaps, or
    with no value at all); boolean when nothing is missing and every value is
    a True/False spelling; string otherwise.  Dates stay strings.
    """
    v = F.col("value")
    present = v.isNotNull()
    agg = cells.groupBy("file_name", "column_position", "column_name").agg(
        F.count(v).alias("n_values"),
        F.count(F.lit(1)).alias("_rows"),
        F.bool_and(F.when(present, F.regexp_like(v, F.lit(_INTEGER)) & v.try_cast("bigint").isNotNull()))
        .alias("_int"),
        F.bool_and(F.when(present, F.regexp_like(v, F.lit(_DECIMAL)))).alias("_dec"),
        F.bool_and(F.when(present, v.isin(*BOOLEAN_TOKENS))).alias("_bool"),
    )
    complete = F.col("n_values") == F.col("_rows")
    some = F.col("n_values") > 0
    spark_type = (
        F.when(complete & some & F.coalesce(F.col("_int"), F.lit(False)), "bigint")
        .when(F.coalesce(F.col("_dec"), F.lit(True)), "double")
        .when(complete & some & F.coalesce(F.col("_bool"), F.lit(False)), "boolean")
        .otherwise("string")
    )
    return agg.select("file_name", "column_position", "column_name", spark_type.alias("spark_type"),
                      F.col("n_values").cast("long").alias("n_values"))


def typed_cells(cells: DataFrame, types: DataFrame) -> DataFrame:
    """Cells with their typed value as text ``s`` and, for numbers, as double ``x``.

    Numbers are keyed on their value ('1' and '1.0' in a double column are
    one value); booleans become 'true'/'false'.
    """
    t = cells.join(types.select("file_name", "column_position", "spark_type"), ["file_name", "column_position"])
    v = F.col("value")
    x = (
        F.when(F.col("spark_type") == "bigint", v.cast("bigint").cast("double"))
        .when(F.col("spark_type") == "double", v.try_cast("double"))
    )
    s = (
        F.when(F.col("spark_type") == "bigint", v.cast("bigint").cast("string"))
        .when(F.col("spark_type") == "double", (v.try_cast("double") + F.lit(0.0)).cast("string"))
        .when(F.col("spark_type") == "boolean", F.when(v.isin(*TRUE_TOKENS), "true")
              .when(v.isNotNull(), "false"))
        .otherwise(v)
    )
    return t.select("file_name", "line_no", "column_position", "column_name", "spark_type",
                    s.alias("s"), x.alias("x"))
