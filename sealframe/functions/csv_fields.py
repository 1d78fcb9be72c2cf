"""Strict parsing of individual CSV lines.

Spark's `from_csv` silently repairs stray quotes and mismatched field counts, and requires the same
column order in every file. Malformed lines in payroll files must be rejected individually instead,
so these expressions do their own validation and splitting.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either fully double-quoted, with inner quotes doubled, or contains no quotes.
# Possessive quantifiers keep matching linear and avoid stack overflows on lines of any length.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_VALID_LINE_PATTERN = rf"\A(?>{_FIELD_PATTERN})(?:,(?>{_FIELD_PATTERN}))*+\z"


def split_line(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), quoted_fields
    )


def split_header(line: Column) -> Column:
    """Return a header's column names, or null if it is empty or its quoting is malformed.

    A leading byte order mark is dropped.
    """
    header = F.nullif(F.regexp_replace(line, r"\A\x{FEFF}", ""), F.lit(""))
    return F.transform(split_line(header), unquote)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a `split_line` field and unescape its inner quotes."""
    content = F.substr(field, F.lit(2), F.length(field) - 2)
    unescaped = F.replace(content, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, so that non-ASCII letters never map to ASCII ones."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def to_integer(text: Column, integer_type: str) -> Column:
    """Parse digits with an optional minus sign and surrounding spaces.

    Return null if the text is malformed or the value overflows `integer_type`.
    """
    return F.when(
        text.rlike(r"\A *+-?[0-9]++ *+\z"), F.trim(text).try_cast(integer_type)
    )
