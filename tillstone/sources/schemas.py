"""The marketplace data model: table schemas and expected primary and foreign keys.

The source systems do not enforce these constraints. Any column can be null, primary keys can be duplicated and
foreign keys can be orphaned, so jobs validate the constraints rather than assume they hold.
"""

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
PRICE = DecimalType(18, 2)


def _build_struct_type(columns: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Entity:
    """A marketplace source table. ``refined`` holds the columns that the silver layer adds or casts."""

    name: str
    key: tuple[str, ...]
    columns: dict[str, DataType]
    refined: dict[str, DataType] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return _build_struct_type(self.columns)

    @property
    def silver_schema(self) -> StructType:
        return _build_struct_type(self.columns | self.refined)


@dataclass(frozen=True)
class ForeignKey:
    """An expected reference from ``column`` in ``child`` to the key column of the same name in ``parent``."""

    child: str
    column: str
    parent: str


ENTITIES = {
    entity.name: entity
    for entity in (
        Entity(
            "customers",
            key=("customer_id",),
            columns=dict(
                customer_id=ID,
                name=TEXT,
                email=TEXT,
                city=TEXT,
                state=TEXT,
                registration_date=DATE,
            ),
            refined=dict(email_domain=TEXT, registration_year=INT),
        ),
        Entity(
            "categories",
            key=("category_id",),
            columns=dict(category_id=ID, category_name=TEXT),
        ),
        Entity(
            "products",
            key=("product_id",),
            columns=dict(
                product_id=ID,
                product_name=TEXT,
                category_id=ID,
                seller_id=ID,
                price=PRICE,
                stock_quantity=INT,
            ),
            refined=dict(stock_status=TEXT),
        ),
        Entity(
            "sellers",
            key=("seller_id",),
            columns=dict(
                seller_id=ID,
                seller_name=TEXT,
                city=TEXT,
                rating=DoubleType(),
                joining_date=DATE,
            ),
        ),
        Entity(
            "orders",
            key=("order_id",),
            columns=dict(
                order_id=ID, customer_id=ID, order_date=DATE, order_status=TEXT
            ),
            refined=dict(is_completed=INT, order_year=INT, order_month=INT),
        ),
        Entity(
            "order_items",
            key=("order_id", "product_id"),
            columns=dict(
                order_id=ID, product_id=ID, quantity=INT, price_at_purchase=PRICE
            ),
            refined=dict(line_total=DecimalType(29, 2)),
        ),
        Entity(
            "payments",
            key=("payment_id",),
            columns=dict(
                payment_id=ID,
                order_id=ID,
                payment_method=TEXT,
                amount=TEXT,
                payment_status=TEXT,
                payment_date=TEXT,
            ),
            refined=dict(payment_id=TEXT, amount=PRICE, payment_date=DATE),
        ),
    )
}

FOREIGN_KEYS = (
    ForeignKey("products", "category_id", "categories"),
    ForeignKey("products", "seller_id", "sellers"),
    ForeignKey("orders", "customer_id", "customers"),
    ForeignKey("order_items", "order_id", "orders"),
    ForeignKey("order_items", "product_id", "products"),
    ForeignKey("payments", "order_id", "orders"),
)

# Change feed: each row is the full order after a change. Rows with the same update_id are duplicates.
ORDER_UPDATES_SCHEMA = _build_struct_type(
    dict(update_id=ID, batch_no=INT, changed_at=TimestampNTZType())
    | ENTITIES["orders"].columns
)

# Raw CSV files from the landing zone, one row per line. Line 1 of each file is its header.
CSV_LINES_SCHEMA = _build_struct_type(
    dict(line_id=ID, entity=TEXT, file_name=TEXT, line_no=INT, line_text=TEXT)
)

SCHEMAS = {name: entity.schema for name, entity in ENTITIES.items()} | {
    "order_updates": ORDER_UPDATES_SCHEMA,
    "csv_lines": CSV_LINES_SCHEMA,
}


class OrderStatus:
    """Valid order statuses. Values must match exactly."""

    PENDING = "Pending"
    PREPARING = "Preparing"
    OUT_FOR_DELIVERY = "Out for Delivery"
    DELIVERED = "Delivered"
    CANCELLED = "Cancelled"
    RETURNED = "Returned"

    OPEN = (PENDING, PREPARING, OUT_FOR_DELIVERY)
    ALL = (*OPEN, DELIVERED, CANCELLED, RETURNED)


class PaymentStatus:
    """Valid payment statuses. Values must match exactly."""

    SUCCESS = "Success"
    DECLINED = "Declined"
    REPAID = "Repaid"
    AWAITING = "Awaiting"

    ALL = (SUCCESS, DECLINED, REPAID, AWAITING)
