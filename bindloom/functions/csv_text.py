"""Parsing expressions for the CSV dialect used in laboratory uploads.

Lines end in LF or CRLF and no field spans lines. A field that starts with a double quote is quoted
up to its closing quote or the end of the line; text after the closing quote is appended to it.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from bindloom.functions.scalars import ColumnOrName, complex_literal

# A field that exactly matches one of these values is read as null.
NULL_MARKERS = [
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
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

# Accepted number formats. Tools that store labels as floats write 1 as '1.0'.
_NUMBER_FORMATS = {
    "int": r"-?[0-9]{1,9}(\.0)?",
    "double": r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?",
}

# Possessive quantifiers stop the regex engine from recursing once per character of a long field.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_COMMA_PREFIXED_FIELD = rf',((?:"{_QUOTED_TEXT}"?)?[^,]*)'
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_TEXT})"?(.*)'


def split_csv_lines(text: ColumnOrName) -> Column:
    """Split file contents into non-empty lines."""
    return array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "")


def split_csv_fields(line: Column) -> Column:
    """Split a line into fields and unquote them."""
    raw_fields = regexp_extract_all(
        concat(lit(","), line), lit(_COMMA_PREFIXED_FIELD), 1
    )
    return when(line.contains('"'), transform(raw_fields, _unquote_field)).otherwise(
        split(line, ",")
    )


def _unquote_field(field: Column) -> Column:
    unescaped = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    suffix = regexp_extract(field, _QUOTED_FIELD, 2)
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)


def nullify_markers(field: Column) -> Column:
    """Return the field, or null if it is a null marker."""
    return when(
        ~array_contains(complex_literal(NULL_MARKERS, "array<string>"), field), field
    )


def is_number(text: Column, data_type: str) -> Column:
    """Return whether the entire text is a valid 'int' or 'double', or null for null input."""
    return text.rlike(rf"\A{_NUMBER_FORMATS[data_type]}\z")


def cast_text(text: Column, data_type: str) -> Column:
    """Cast the text to ``data_type``, stripping a trailing '.0' for integer types."""
    if data_type.endswith("int"):
        text = regexp_replace(text, r"\.0\z", "")
    return text.cast(data_type)


def parse_field(field: Column, data_type: str) -> Column:
    """Parse a field as ``data_type``, treating null markers as null."""
    return cast_text(nullify_markers(field), data_type)
