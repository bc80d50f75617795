"""Split delimited lines whose delimiter varies by row.

A field either contains no double quotes or is fully quoted, in which case delimiters are literal and quotes are escaped
by doubling. Spark's ``from_csv`` needs one delimiter for all rows and repairs malformed quoting instead of reporting it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches one field and its trailing delimiter, given as a code point. Possessive quantifiers prevent a stack overflow
# on long lines.
_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^"\x{%1$x}]*+)\x{%1$x}'


def field_pattern(delimiter: Column) -> Column:
    """Return the regex for ``split_fields``, or null unless the delimiter is a single non-quote character."""
    is_valid = (F.length(delimiter) == 1) & (delimiter != '"')
    return F.when(is_valid, F.format_string(_FIELD_PATTERN, F.ascii(delimiter)))


def split_fields(line: Column, delimiter: Column, pattern: Column) -> Column:
    """Split a line into fields, preserving quotes and stopping at the first malformed field."""
    return F.regexp_extract_all(F.concat(line, delimiter), pattern, 1)


def is_fully_parsed(fields: Column, line: Column, delimiter: Column) -> Column:
    """Check whether the split fields cover the entire line, which means that its quoting is valid."""
    return F.call_function("array_join", fields, delimiter) == line


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a field, if any, and unescape doubled quotes."""
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
