"""Task size limits for steps whose rows use far more memory than their compressed size suggests.

Spark sizes tasks by file or shuffle bytes. Ids and repeated names compress to a few bytes, so a default-sized task
can sort or count many millions of rows. Session settings that already specify smaller tasks are preserved.
"""

import re
from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from tillstone.session import overriding

ROWS_PER_TASK = 1_000_000
SCAN_BYTES = {
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    "spark.sql.files.openCostInBytes": 1 << 20,
}
SHUFFLE_BYTES = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 16 << 20,
}


def limit_scan_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits each file scan task to a few megabytes."""
    return overriding(spark, _cap_size_settings(spark, SCAN_BYTES))


def limit_task_size(
    spark: SparkSession, shuffle_rows: int = 0
) -> AbstractContextManager[None]:
    """Like ``limit_scan_size``, but also limits shuffles. ``shuffle_rows`` is the largest one's row count, if known."""
    n_partitions = max(
        shuffle_rows // ROWS_PER_TASK,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return overriding(
        spark,
        _cap_size_settings(spark, SCAN_BYTES | SHUFFLE_BYTES)
        | {"spark.sql.shuffle.partitions": n_partitions},
    )


def _cap_size_settings(spark: SparkSession, limits: dict[str, int]) -> dict[str, int]:
    return {
        name: min(limit, _parse_bytes(spark.conf.get(name)))
        for name, limit in limits.items()
    }


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")
