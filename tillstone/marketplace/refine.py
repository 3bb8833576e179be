"""Silver-layer transformations for each entity. No rows are dropped, even if incomplete or invalid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.functions.dates import order_month_columns
from tillstone.functions.money import line_total
from tillstone.functions.text import email_domain, parse_amount, parse_date
from tillstone.sources.schemas import OrderStatus
from tillstone.sources.shop import Shop


def refine_customers(customers: DataFrame) -> DataFrame:
    """Add ``email_domain`` and ``registration_year``."""
    return customers.withColumns(
        {
            "email_domain": email_domain(F.col("email")),
            "registration_year": F.year("registration_date"),
        }
    )


def refine_orders(orders: DataFrame) -> DataFrame:
    """Add ``is_completed`` (1 if delivered, else 0), ``order_year`` and ``order_month``."""
    is_delivered = F.col("order_status").eqNullSafe(OrderStatus.DELIVERED)
    return orders.withColumns(
        {"is_completed": is_delivered.cast("int"), **order_month_columns()}
    )


def refine_order_items(order_items: DataFrame) -> DataFrame:
    """Add ``line_total``."""
    return order_items.withColumn("line_total", line_total())


def refine_products(products: DataFrame) -> DataFrame:
    """Add ``stock_status``. A null stock quantity is treated as out of stock."""
    in_stock = F.col("stock_quantity") > 0
    return products.withColumn(
        "stock_status", F.when(in_stock, "in_stock").otherwise("out_of_stock")
    )


def parse_payment_columns() -> dict[str, Column]:
    """Return expressions that trim and parse the ``amount`` and ``payment_date`` strings."""
    return {
        "amount": parse_amount(F.trim("amount")),
        "payment_date": parse_date(F.trim("payment_date")),
    }


def is_unparseable_payment() -> Column:
    """Check whether a raw payment has a non-null amount or date that cannot be parsed."""
    invalid_amount, invalid_date = (
        F.col(name).isNotNull() & parsed.isNull()
        for name, parsed in parse_payment_columns().items()
    )
    return invalid_amount | invalid_date


def refine_payments(payments: DataFrame) -> DataFrame:
    """Parse amounts and dates (null if unparseable) and cast ``payment_id`` to string."""
    return payments.withColumns(
        {"payment_id": F.col("payment_id").cast("string"), **parse_payment_columns()}
    )


_SILVER_TRANSFORMS = {
    "customers": refine_customers,
    "products": refine_products,
    "orders": refine_orders,
    "order_items": refine_order_items,
    "payments": refine_payments,
}


def transform_to_silver(entity: str, df: DataFrame) -> DataFrame:
    """Apply the entity's silver transformation. Categories and sellers pass through unchanged."""
    return _SILVER_TRANSFORMS[entity](df) if entity in _SILVER_TRANSFORMS else df


def refined(shop: Shop, entity: str) -> DataFrame:
    """Return an entity's silver rows, reusing the stored table if the shop reads silver to avoid re-parsing."""
    silver_df = shop.stored_silver(entity)
    return transform_to_silver(entity, shop[entity]) if silver_df is None else silver_df
