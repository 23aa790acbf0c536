"""The shop's data model: five tables, their raw staging schemas, two streaming feeds and the categorical values."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INTEGER = LongType()
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(12, 2)

COMPLETED = "completed"
CANCELLED = "cancelled"
PROCESSING = "processing"

# Documented categorical values. They are not enforced, and the analyses compare values exactly as stored.
COUNTRIES = (
    "US",
    "UK",
    "Canada",
    "Germany",
    "Australia",
    "France",
    "Indonesia",
    "Singapore",
)
SEGMENTS = ("retail", "wholesale", "enterprise")
CATEGORIES = ("Electronics", "Apparel", "Home & Garden", "Sports", "Books", "Beauty")
RETURN_REASONS = ("Damaged", "Wrong item", "Changed mind", "Not as described")
STATUSES = (COMPLETED, CANCELLED, PROCESSING)

RETURN_PERIOD_DAYS = 30

# Sort keys for changes to the same row; higher values mean a more recent change.
CHANGE_ORDER_COLUMNS = ["changed_at", "change_id"]


def columns(**types: DataType) -> StructType:
    """Build a schema with the given columns, in order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class Table:
    """Definition of a shop table. The first column is the primary key, and every column is required."""

    name: str
    schema: StructType

    @property
    def key(self) -> str:
        return self.schema.names[0]

    @property
    def columns(self) -> list[str]:
        return list(self.schema.names)

    @property
    def types(self) -> dict[str, DataType]:
        return {field.name: field.dataType for field in self.schema}

    @property
    def stored_name(self) -> str:
        return f"shop_{self.name}"

    @property
    def staged_name(self) -> str:
        return f"staged_{self.name}"

    @property
    def applied_name(self) -> str:
        return f"applied_{self.name}"

    @property
    def staged_schema(self) -> StructType:
        """Raw staging schema: adds a change ID and timestamp, with dates as strings and amounts as doubles."""
        type_overrides = {DATE: TEXT, MONEY: DoubleType()}
        staged_types = {
            name: type_overrides.get(data_type, data_type)
            for name, data_type in self.types.items()
        }
        return columns(change_id=INTEGER, changed_at=TIMESTAMP, **staged_types)


CUSTOMERS = Table(
    "customers",
    columns(
        customer_id=INTEGER,
        name=TEXT,
        email=TEXT,
        country=TEXT,
        signup_date=DATE,
        segment=TEXT,
    ),
)
PRODUCTS = Table(
    "products",
    columns(product_id=INTEGER, name=TEXT, category=TEXT, price=MONEY, cost=MONEY),
)
ORDERS = Table(
    "orders",
    columns(
        order_id=INTEGER,
        customer_id=INTEGER,
        order_date=DATE,
        status=TEXT,
        shipping_country=TEXT,
    ),
)
ORDER_ITEMS = Table(
    "order_items",
    columns(
        item_id=INTEGER,
        order_id=INTEGER,
        product_id=INTEGER,
        quantity=INTEGER,
        unit_price=MONEY,
    ),
)
RETURNS = Table(
    "returns",
    columns(return_id=INTEGER, order_id=INTEGER, reason=TEXT, return_date=DATE),
)
TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, RETURNS)

# (child, parent) pairs. The child's foreign key has the same name as the parent's primary key.
FOREIGN_KEYS = (
    (ORDERS, CUSTOMERS),
    (ORDER_ITEMS, ORDERS),
    (ORDER_ITEMS, PRODUCTS),
    (RETURNS, ORDERS),
)

CATEGORICAL_COLUMNS = {
    CUSTOMERS: {"country": COUNTRIES, "segment": SEGMENTS},
    PRODUCTS: {"category": CATEGORIES},
    ORDERS: {"status": STATUSES, "shipping_country": COUNTRIES},
    RETURNS: {"reason": RETURN_REASONS},
}

ORDER_FEED = "order_feed"
ORDER_ITEM_FEED = "order_item_feed"

SCHEMAS = {
    **{table.stored_name: table.schema for table in TABLES},
    **{table.staged_name: table.staged_schema for table in TABLES},
    ORDER_FEED: columns(
        message_id=INTEGER, received_at=TIMESTAMP, event_time=TIMESTAMP, **ORDERS.types
    ),
    ORDER_ITEM_FEED: columns(
        item_id=INTEGER,
        received_at=TIMESTAMP,
        event_time=TIMESTAMP,
        order_id=INTEGER,
        product_id=INTEGER,
        quantity=INTEGER,
        unit_price=MONEY,
    ),
}


def get_table(name: str) -> Table:
    for table in TABLES:
        if table.name == name:
            return table
    raise ValueError(
        f"Unknown table {name!r}; choose from {', '.join(table.name for table in TABLES)}"
    )
