"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

Nothing is held on an executor's own disk, so losing an executor loses no result.
"""

import contextlib
import functools
import tempfile
import uuid
import weakref
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tillstone.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Maps each ``materialize`` result that is still referenced to the callback that deletes its files.
_CLEANUP_HANDLERS = weakref.WeakKeyDictionary()


def get_shared_location(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


@functools.cache
def _get_application_folder(spark: SparkSession, shared: str) -> Folder:
    return Folder(spark, Folder(spark, shared).child_until_exit("tillstone"))


def _get_scratch_folder(spark: SparkSession) -> Folder:
    return _get_application_folder(spark, get_shared_location(spark))


def new_scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch location that is removed when the application exits."""
    return f"{_get_scratch_folder(spark).location}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, superseding: DataFrame | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage and read it back, so it is computed only once.

    This truncates the lineage like a checkpoint, but also gives the planner the result's actual size, so it is
    broadcast only if it really is small. Later scans benefit from column pruning.

    In a loop, pass the previous result as ``superseding``. If it came from this function, its files are deleted
    once the new ones are written, and it must not be read again.
    """
    location, cleanup = _get_scratch_folder(rows.sparkSession).removable_child("rows")
    materialized_df = _write_and_reload(rows.sparkSession, rows, f"{location}/data")
    _CLEANUP_HANDLERS[materialized_df] = cleanup
    if superseding is not None and superseding in _CLEANUP_HANDLERS:
        _CLEANUP_HANDLERS.pop(superseding)()
    return materialized_df


@contextlib.contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but read through ``spark`` and delete the files after the block, for long-running jobs."""
    with _get_scratch_folder(spark).temporary_child("rows") as location:
        yield _write_and_reload(spark, rows, f"{location}/data")


def _write_and_reload(spark: SparkSession, rows: DataFrame, location: str) -> DataFrame:
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)
