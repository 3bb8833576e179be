"""Strict string parsing. Invalid values become null."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Accepted formats for integers, decimal numbers, monetary amounts and dates.
INTEGER_PATTERN = "-?[0-9]+"
NUMBER_PATTERN = "-?[0-9]+([.][0-9]+)?"
AMOUNT_PATTERN = "-?[0-9]{1,16}([.][0-9]{1,2})?"
ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def fully_matches(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches ``pattern``. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def ascii_fold(text: Column) -> Column:
    """Trim spaces and lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an integer within the range of ``data_type``."""
    return F.when(fully_matches(text, INTEGER_PATTERN), text.try_cast(data_type))


def parse_amount(text: Column) -> Column:
    """Parse an amount with up to two decimal places, rejecting currency symbols and thousands separators."""
    return F.when(fully_matches(text, AMOUNT_PATTERN), text.try_cast("decimal(18,2)"))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return F.when(fully_matches(text, ISO_DATE_PATTERN), text.try_cast("date"))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``. Supports all types used by the marketplace tables."""
    match data_type.typeName():
        case "string":
            return text
        case "integer" | "long":
            return parse_integer(text, data_type.simpleString())
        case "double":
            return F.when(fully_matches(text, NUMBER_PATTERN), text.try_cast("double"))
        case "decimal":
            return parse_amount(text)
        case "date":
            return parse_date(text)
    raise TypeError(f"cannot read text as {data_type.simpleString()}")


def email_domain(email: Column) -> Column:
    """Extract the text between the first ``@`` and the next ``@`` or end of string. Null if there is no ``@``."""
    return F.get(F.split(email, "@"), 1)
