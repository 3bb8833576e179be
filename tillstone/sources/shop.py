"""Storage-independent access to a job's input tables."""

import os
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.sources.csv_files import read_csv
from tillstone.sources.landing import read_landing_lines
from tillstone.sources.schemas import SCHEMAS
from tillstone.sources.warehouse import Warehouse


class Shop:
    """Marketplace tables with their declared schemas, accessed by name: ``shop["orders"]``.

    Tables are loaded lazily, so only those that a job reads need to exist.
    """

    def __init__(
        self,
        open_table: Callable[[str], DataFrame],
        open_silver: Callable[[str], DataFrame | None] = lambda name: None,
    ):
        self._open_table = open_table
        self._open_silver = open_silver

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def stored_silver(self, name: str) -> DataFrame | None:
        """Return the silver table with its stored types, derived columns and partitions, or None for other sources."""
        return self._open_silver(name)

    def replacing(self, **tables: DataFrame) -> "Shop":
        """Return a copy with the given tables overridden, for example to run a report without cancelled orders."""
        return Shop(
            lambda name: tables[name] if name in tables else self[name],
            lambda name: None if name in tables else self.stored_silver(name),
        )

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str | os.PathLike) -> "Shop":
        """Read tables from ``<folder>/shop_<name>.parquet``, each a file or a folder of files."""
        return cls(
            lambda name: spark.read.schema(SCHEMAS[name]).parquet(
                f"{folder}/shop_{name}.parquet"
            )
        )

    @classmethod
    def from_csv(
        cls,
        spark: SparkSession,
        folder: str | os.PathLike,
        *,
        single_line: Collection[str] = (),
    ) -> "Shop":
        """Read exports from ``<folder>/<name>.csv``, each a file or a folder of files.

        ``single_line`` lists the tables with no multiline values, so their large files can be split across tasks.
        """
        return cls(
            lambda name: read_csv(
                spark,
                f"{folder}/{name}.csv",
                SCHEMAS[name],
                single_line=name in single_line,
            )
        )

    @classmethod
    def from_landing(cls, spark: SparkSession, folder: str | os.PathLike) -> "Shop":
        """Read unvalidated files from ``<folder>/<entity>/<file_name>`` as a single ``csv_lines`` table."""
        return cls.from_frames(csv_lines=read_landing_lines(spark, folder))

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse, layer: str = "silver") -> "Shop":
        """Read tables from a warehouse layer. Silver includes the order changes merged so far."""
        return cls(
            lambda name: _cast_to_declared_schema(
                name, warehouse.read(f"{layer}_{name}")
            ),
            lambda name: (
                warehouse.read(f"silver_{name}") if layer == "silver" else None
            ),
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, prefix: str) -> "Shop":
        """Read Spark catalog tables of any format, named ``<prefix><name>``, such as ``sales.silver_orders``."""
        return cls(
            lambda name: _cast_to_declared_schema(name, spark.table(f"{prefix}{name}"))
        )

    @classmethod
    def from_frames(cls, **tables: DataFrame) -> "Shop":
        """Wrap existing DataFrames, such as tables loaded over JDBC."""
        return cls(tables.__getitem__)


ShopSource = Shop | str | os.PathLike


def open_shop(spark: SparkSession, source: ShopSource) -> Shop:
    """Return ``source`` if it is already a ``Shop``; otherwise open the Parquet tables at that path."""
    return source if isinstance(source, Shop) else Shop.from_parquet(spark, source)


def _cast_to_declared_schema(name: str, df: DataFrame) -> DataFrame:
    return df.select(
        *[F.col(field.name).cast(field.dataType) for field in SCHEMAS[name]]
    )
