"""Landed CSV files held as text lines (file, line number, line).

Each file's lines in line-number order form one CSV file with a header.  A
line never spans two rows, so every data line is split on its own: fields bind by
position, missing fields are null, extra fields are dropped, empty fields (quoted
or not) are null, and a price that does not spell a number is null.  A quoted field
loses its quotes; one with doubled quotes inside stays exactly as written.
Splitting is a narrow, per-row projection: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.schema import RAW_COLUMNS

# A field with the comma behind it (the last one gets a comma first).
_FIELD = r'("[^"]*(?:""[^"]*)*"|[^,]*),'
_NUMBER = r"^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)[\x00-\x20]*$"


def number(text: Column) -> Column:
    """The double that a text spells (edge spaces, exponent and NaN allowed), else null."""
    return F.when(text.rlike(_NUMBER), F.btrim(text).try_cast("double"))


def fields(line: Column) -> Column:
    """The fields of one CSV line as text, null where empty."""
    found = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD), F.lit(1))

    def bare(field: Column) -> Column:
        inner = F.substr(field, F.lit(2), F.length(field) - 2)
        quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
        return F.nullif(F.when(quoted & ~F.contains(inner, F.lit('"')), inner).otherwise(field), F.lit(""))

    return F.transform(found, bare)


def fields_to_raw(found: Column) -> list[Column]:
    """The eight raw columns of split fields."""
    at = {c: F.get(found, F.lit(i)) for i, c in enumerate(RAW_COLUMNS)}
    return [(number(at[c]) if c == "price" else at[c]).alias(c) for c in RAW_COLUMNS]


def _is_data_line(line_no: Column, line: Column) -> Column:
    # Line 1 is the header; lines of only whitespace are blank and give no row.
    return (line_no > 1) & (F.regexp_replace(line, r"^[\x00-\x20]+$", "") != "")


def lines_to_raw(lines: DataFrame, line_no: str = "line_no", line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """CSV text lines -> raw order lines with the eight-column raw schema, and the columns ``keep`` of the lines."""
    data = lines.where(_is_data_line(F.col(line_no), F.col(line)))
    return data.select(fields(F.col(line)).alias("f"), *keep).select(*fields_to_raw(F.col("f")), *keep)


def csv_line_faults(lines: DataFrame) -> DataFrame:
    """Data lines that do not fit the eight-field raw schema, with a reason.

    Reasons, first match wins: 'field_count' (other than 8 fields), 'bad_price'
    (a non-empty price that does not read as a number), 'empty' (all 8 fields
    empty).  Headers and blank lines are not data lines.
    """
    data = lines.where(_is_data_line(F.col("line_no"), F.col("line")))
    parsed = data.select("file_name", "line_no", "line", fields(F.col("line")).alias("f"))
    price = F.get("f", F.lit(RAW_COLUMNS.index("price")))
    reason = (
        F.when(F.size("f") != len(RAW_COLUMNS), F.lit("field_count"))
        .when(price.isNotNull() & number(price).isNull(), F.lit("bad_price"))
        .when(F.forall("f", F.isnull), F.lit("empty"))
    )
    return (
        parsed.select("file_name", "line_no", "line", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
