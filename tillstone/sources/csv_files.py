"""Lossless CSV with headers and RFC 4180 quoting.

An unquoted empty field is null and ``""`` is an empty string. Leading and trailing whitespace, backslashes and
line breaks are preserved.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files cannot be split across tasks, so limit the size of exported files.
ROWS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, location: str, compression: str | None = None) -> None:
    """Write ``df`` to a new folder of optionally compressed CSV files that round-trip through ``read_csv``."""
    df.write.options(**CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE).csv(
        location, compression=compression
    )


def read_csv(
    spark: SparkSession,
    location: str,
    schema: StructType | None = None,
    *,
    single_line: bool = False,
) -> DataFrame:
    """Read a CSV file or a folder of CSV files.

    A header or value that does not match ``schema`` fails the read instead of producing nulls. Without ``schema``,
    types are inferred from all values, which takes an extra pass, and empty strings are read as null.

    Spark can split a large file across tasks only if no value contains a line break. A schema without string
    columns guarantees this; otherwise, set ``single_line`` if the data is known to have no multiline values.
    """
    multiline = not single_line and (
        schema is None or any(field.dataType == StringType() for field in schema)
    )
    reader = spark.read.options(**CSV_OPTIONS, multiLine=multiline, mode="FAILFAST")
    if schema is None:
        return reader.csv(location, inferSchema=True)
    # Spark reads nullValue as null even when it is quoted. A random sentinel preserves "" as an empty string.
    return reader.csv(
        location, schema=schema, enforceSchema=False, nullValue=uuid.uuid4().hex
    )
