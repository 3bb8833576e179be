"""Strict RFC 4180 parsing of individual CSV lines.

Spark's CSV parser silently repairs malformed quoting and requires a schema up front. Validating incoming files
requires detecting malformed lines and counting the fields each line actually has.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstone.functions.text import fully_matches

# A field is either fully quoted with embedded quotes doubled, or contains no quotes. Possessive quantifiers
# ensure that matching takes linear time and constant stack space regardless of line length.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if it has a stray or unclosed quote."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        fully_matches(line, f"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"),
        F.transform(fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
