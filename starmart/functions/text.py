"""String normalization consistent with Python's ``str.strip``, ``str.title``, ``str.upper`` and ``str.lower``."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.names import ColumnOrName, column

# Unicode whitespace plus the separators U+001C to U+001F. The highest code point is the ideographic space, U+3000.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_UNCASED_CHAR_PATTERN = r"[^a-zA-Z\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"


def strip_text(value: ColumnOrName) -> Column:
    """Cast to string and strip leading and trailing whitespace. Spark's ``trim`` would remove only plain spaces."""
    return F.btrim(column(value).cast("string"), F.lit(WHITESPACE))


def upper_text(value: ColumnOrName) -> Column:
    """Strip whitespace and convert to uppercase."""
    return _change_case_in_root_locale(F.upper, strip_text(value))


def lower_text(value: ColumnOrName) -> Column:
    """Strip whitespace and convert to lowercase."""
    return _change_case_in_root_locale(F.lower, strip_text(value))


def title_text(value: ColumnOrName) -> Column:
    """Strip, then capitalise each letter not preceded by a cased letter: ``d'ora-mirim`` becomes ``D'Ora-Mirim``.

    ``initcap`` only treats spaces as word boundaries, so a temporary space is inserted after every uncased character.
    Unlike mapping over an array of words, this preserves whole-stage code generation.
    """
    padded = F.regexp_replace(strip_text(value), _UNCASED_CHAR_PATTERN, "$0 ")
    return F.regexp_replace(F.initcap(padded), f"({_UNCASED_CHAR_PATTERN}) ", "$1")


def empty_to_null(value: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(column(value), F.lit(""))


def header_name(value: ColumnOrName) -> Column:
    """Normalize a header field to a column name: strip, lowercase, and replace spaces and hyphens with underscores."""
    return F.translate(lower_text(value), " -", "__")


def _change_case_in_root_locale(
    change_case: Callable[[Column], Column], text: Column
) -> Column:
    """Convert case in the root locale. For uncollated strings Spark uses the JVM locale, which may map I to dotless i."""
    return change_case(F.collate(text, "UNICODE")).cast("binary").cast("string")
