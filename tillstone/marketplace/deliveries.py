"""Headers and data lines of delivered CSV files whose contents cannot be trusted.

The input has one row per line (see ``tillstone.sources.landing``). Lines are never grouped by file: each meets
its file's header through a join, so one huge file spreads over the cluster like many small ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.functions.csv_fields import split_fields
from tillstone.functions.text import ascii_fold
from tillstone.operators.frames import allow_skew_join_split
from tillstone.sources.scratch import materialize

FILE_KEY = ["entity", "file_name"]


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Each header's ``header_text``, its fields as ``header`` and, trimmed and lower-cased, as ``names``.

    Both lists are null if the header is badly quoted. The result is stored, so that its true size decides
    whether the lines have to be shuffled to meet it.
    """
    first_lines = lines.filter(F.col("line_no") == 1)
    headers = first_lines.groupBy(*FILE_KEY).agg(
        F.min_by("line_text", "line_id").alias("header_text")
    )
    parsed = headers.withColumn("header", split_fields(F.col("header_text")))
    return materialize(parsed.withColumn("names", F.transform("header", ascii_fold)))


def data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Every line after the first, with the columns of its file's header, its ``fields`` and its ``kind``."""
    joined = lines.filter(F.col("line_no") != 1).join(headers, FILE_KEY, "left")
    kind = (
        F.when(F.col("line_text") == "", "blank")
        .when(F.col("line_text") == F.col("header_text"), "header_repeat")
        .when(F.array_size("fields") == F.array_size("header"), "row")
        .otherwise("malformed")
    )
    return (
        allow_skew_join_split(joined)
        .withColumn("fields", split_fields(F.col("line_text")))
        .withColumn("kind", kind)
    )


def get_field_by_name(name: str) -> Column:
    """A line's field under a header name; null if its file has no such column."""
    return F.get("fields", (F.array_position("names", name) - 1).cast("int"))
