"""Range validation rules. Nulls are never out of range; they are reported as missing instead."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstone.operators.checks import any_of

# Predicates that valid values must satisfy, keyed by entity and silver column.
VALID_RANGES = {
    "products": {
        "price": lambda price: price > 0,
        "stock_quantity": lambda stock: stock >= 0,
    },
    "sellers": {"rating": lambda rating: rating.between(1, 5)},
    "order_items": {
        "quantity": lambda quantity: quantity > 0,
        "price_at_purchase": lambda price: price > 0,
    },
    "payments": {"amount": lambda amount: amount >= 0},
}


def build_range_violation_conditions(entity: str) -> dict[str, Column]:
    """Return the out-of-range condition for each validated column of an entity."""
    return {
        column: ~is_valid(F.col(column))
        for column, is_valid in VALID_RANGES.get(entity, {}).items()
    }


def is_out_of_range(entity: str) -> Column:
    """Check whether an entity's silver row violates any range rule."""
    return any_of(build_range_violation_conditions(entity).values())
