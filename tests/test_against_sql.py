"""Check that every query with a reference SQL file matches the result of running that SQL in DuckDB."""

from pathlib import Path

import pytest

from tests.support import assert_query_matches_sql
from tillstone.jobs import JOB_PACKAGES, discover_batch_jobs

SQL_FILES = sorted(
    file
    for package in JOB_PACKAGES
    for file in Path(package.__file__).parent.glob("sql/*.sql")
)

SORT_COLUMNS = {
    "customer_revenue_rank": ["rank"],
    "monthly_growth": ["year", "month"],
    "orders_per_customer": ["customer_id"],
    "quantity_by_product": ["total_quantity", "product_id"],
    "revenue_by_customer": ["customer_id"],
    "revenue_by_month": ["order_year", "order_month"],
    "revenue_by_product": ["total_revenue", "product_id"],
    "revenue_by_seller": ["total_revenue", "seller_id"],
    "successful_payments_by_method": ["total_amount"],
}


@pytest.mark.parametrize("statement", SQL_FILES, ids=lambda sql_file: sql_file.stem)
def test_query_matches_reference_sql(spark, shop_folders, statement):
    query = discover_batch_jobs()[statement.stem]
    sql = statement.read_text(encoding="utf-8")
    assert_query_matches_sql(
        spark, query, sql, shop_folders.values(), SORT_COLUMNS.get(statement.stem, ())
    )
