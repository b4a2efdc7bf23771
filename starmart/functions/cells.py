"""Parsing for CSV records with an unknown field count, which ``from_csv`` would need to know in advance."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.names import ColumnOrName, column

BYTE_ORDER_MARK = "\ufeff"

# Strings treated as null in source files. These match the default NA values in pandas.
NULL_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_AND_COMMA_PATTERN = rf'((?:"{QUOTED_TEXT_PATTERN}")?+[^,]*+),'
_COMPLETE_FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+'


def split_record(record: ColumnOrName) -> Column:
    """Split a record into an array of unquoted, untrimmed fields. A quote that does not open a field is a literal."""
    text = column(record)
    fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(_FIELD_AND_COMMA_PATTERN), 1
    )
    return F.when(text.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(text, ",")
    )


def is_complete_record(line: ColumnOrName) -> Column:
    """Check whether a record's first line is the complete record, i.e. it leaves no quoted field unclosed."""
    text = column(line)
    return ~text.contains('"') | text.rlike(
        rf"\A(?:{_COMPLETE_FIELD_PATTERN},)*+{_COMPLETE_FIELD_PATTERN}\z"
    )


def missing_to_null(cell: ColumnOrName) -> Column:
    """Replace any of ``NULL_VALUES`` with null. Matching is case- and whitespace-sensitive."""
    text = column(cell)
    return F.when(~text.isin(*NULL_VALUES), text)


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, rf'\A"({QUOTED_TEXT_PATTERN})"', "$1")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)
