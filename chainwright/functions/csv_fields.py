"""Parsing of CSV lines with an unknown number of fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# Matches a comma and the following field. In a quoted field, a doubled quote is an escaped quote,
# and an unterminated quote extends to the end of the line.
FIELD_PATTERN = r',((?:"[^"]*+(?:""[^"]*+)*+"?)?[^,]*+)'
QUOTED_PATTERN = r'^"([^"]*+(?:""[^"]*+)*+)"?'


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of fields, stripping enclosing quotes."""
    fields = regexp_extract_all(concat(lit(","), line), lit(FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(regexp_replace(field, QUOTED_PATTERN, "$1"), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
