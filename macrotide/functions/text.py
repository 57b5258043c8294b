"""Strict parsers for string columns.

Spark's casts are lenient: they accept ``' 1'``, ``'1d'`` and ``'2024-1-5 junk'``. Each parser here
validates the format first and returns null for invalid input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from macrotide.functions.numbers import is_finite

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"

# Inclusive code point ranges of all characters with the Unicode White_Space property.
_WHITE_SPACE_RANGES = (
    (0x0009, 0x000D),
    (0x0020, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITE_SPACE = "".join(
    chr(code_point)
    for first, last in _WHITE_SPACE_RANGES
    for code_point in range(first, last + 1)
)


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer consisting of an optional sign and ASCII digits."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign, fraction and exponent."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def parse_month(text: Column) -> Column:
    """Parse a month number from 1 to 12."""
    return F.when(text.rlike(r"\A\+?0*(?:[1-9]|1[0-2])\z"), text.try_cast("int"))


def parse_year(text: Column) -> Column:
    """Parse a year from 1 to 9999."""
    return F.when(text.rlike(r"\A\+?0*[1-9][0-9]{0,3}\z"), text.try_cast("int"))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def strip_white_space(text: Column) -> Column:
    """Trim Unicode whitespace from both ends; Spark's ``trim`` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalise_label(text: Column) -> Column:
    """Normalise a name or address for matching.

    Lowercases ASCII letters, collapses and trims whitespace, and returns null for an empty result.
    """
    lowercased = F.translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return empty_to_null(F.trim(F.regexp_replace(lowercased, r"[ \t\r\n]+", " ")))
