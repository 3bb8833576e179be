"""Bronze, silver and gold tables, quality checks and analytics for marketplace data on Apache Spark."""

from tillstone.session import build_session
from tillstone.sources.shop import Shop
from tillstone.sources.warehouse import Warehouse

__all__ = ["Shop", "Warehouse", "build_session"]
