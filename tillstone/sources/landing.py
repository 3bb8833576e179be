"""Read CSV files from a landing zone as raw, unparsed lines."""

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstone.sources.folders import Folder
from tillstone.sources.scratch import materialize


def read_landing_lines(spark: SparkSession, folder: str | os.PathLike) -> DataFrame:
    """Read the lines of all files at ``<folder>/<entity>/<file_name>`` as the ``csv_lines`` table.

    A file name may include subfolders. Large files are read in parallel, in blocks. Each line number is the line's
    position within its block plus the line count of the preceding blocks, so no file has to be processed by a
    single task.
    """
    location = Folder(spark, os.fspath(folder)).location
    lines = materialize(
        spark.read.text(location, recursiveFileLookup=True).select(
            F.monotonically_increasing_id().alias("line_id"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("value").alias("line_text"),
        )
    )
    preceding_line_count = F.sum(F.count("*")).over(
        Window.partitionBy("path").orderBy("block")
    ) - F.count("*")
    block_offsets = materialize(
        lines.groupBy("path", "block")
        .agg((preceding_line_count + 1 - F.min("line_id")).alias("shift"))
        .withColumns(_parse_entity_and_file_name(F.col("path"), location))
    )
    line_no = (F.col("line_id") + F.col("shift")).cast("int").alias("line_no")
    return lines.join(block_offsets, ["path", "block"]).select(
        "line_id", "entity", "file_name", line_no, "line_text"
    )


def _parse_entity_and_file_name(uri: Column, location: str) -> dict[str, Column]:
    # Escape plus signs first: url_decode expects form encoding and would turn them into spaces.
    path = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    depth = len(re.findall("[^/]+", location))
    segments = F.split(path, "/+", depth + 2)
    return {"entity": F.get(segments, depth), "file_name": F.element_at(segments, -1)}
