"""Generate a synthetic shop dataset of any size for demos and load tests.

Every value is a deterministic function of the seed and row id, and child ids are derived from parent ids. Each
table is therefore generated without joins or shuffles and is reproducible on any cluster. Order, order item and
return ids are unique but not contiguous.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence

from tillroll.functions.dates import shift_date
from tillroll.functions.draws import KeyedRandom
from tillroll.functions.text import format_label
from tillroll.loading.tables import LOAD_REPORT, SHOP_TABLES, write_shop
from tillroll.quality.stored import table_row_counts
from tillroll.schema import (
    CANCELLED,
    CATEGORIES,
    COMPLETED,
    COUNTRIES,
    MONEY,
    PROCESSING,
    RETURN_PERIOD_DAYS,
    RETURN_REASONS,
    SEGMENTS,
)
from tillroll.sources.shop import Shop, Source, open_shop
from tillroll.sources.versions import new_version

DEFAULT_SEED = 42

# Distribution parameters for the synthetic data. Ranges are inclusive, and all sampling is uniform.
PRICE_CENTS = (1_000, 50_000)
COST_SHARE = (0.3, 0.7)
FIRST_SIGNUP = date(2021, 1, 1)
SIGNUP_DAYS = (0, 1_095)
ORDERS_PER_CUSTOMER = (0, 12)
DAYS_TO_ORDER = (1, 900)
LAST_ORDER = date(2023, 12, 31)
STATUS_WEIGHTS = {COMPLETED: 3, CANCELLED: 1, PROCESSING: 1}
LINES_PER_ORDER = (1, 5)
QUANTITY = (1, 4)
RETURN_RATE = 0.12
DAYS_TO_RETURN = (2, RETURN_PERIOD_DAYS)

# Customers average 18 order items each, so every task writes a file of a few million rows.
_IDS_PER_TASK = 250_000


@dataclass(frozen=True)
class SyntheticShop:
    """Generator for a synthetic shop dataset. No orders are generated if there are no products."""

    spark: SparkSession
    customer_count: int = 300
    product_count: int = 50
    seed: int = DEFAULT_SEED

    @classmethod
    def sized_like(cls, shop: Shop, seed: int = DEFAULT_SEED) -> "SyntheticShop":
        """Create a synthetic shop with the same customer and product counts as ``shop``."""
        return cls(shop.spark, shop.customers.count(), shop.products.count(), seed)

    def products(self) -> DataFrame:
        rng = KeyedRandom("product_id", self.seed)
        low, high = COST_SHARE
        cost_share = low + (high - low) * rng.fraction("cost")
        return self._ids("product_id", self.product_count).select(
            "product_id",
            format_label("Product %d", "product_id").alias("name"),
            rng.choice("category", CATEGORIES).alias("category"),
            self._price().alias("price"),
            (self._price() * cost_share).cast(MONEY).alias("cost"),
        )

    def customers(self) -> DataFrame:
        rng = KeyedRandom("customer_id", self.seed)
        return self._ids("customer_id", self.customer_count).select(
            "customer_id",
            format_label("Customer %d", "customer_id").alias("name"),
            format_label("customer%d@shop.example", "customer_id").alias("email"),
            rng.choice("country", COUNTRIES).alias("country"),
            shift_date(lit(FIRST_SIGNUP), rng.integer("signup", *SIGNUP_DAYS)).alias(
                "signup_date"
            ),
            rng.choice("segment", SEGMENTS).alias("segment"),
        )

    def orders(self) -> DataFrame:
        rng = KeyedRandom("order_id", self.seed)
        statuses = [
            status for status, weight in STATUS_WEIGHTS.items() for _ in range(weight)
        ]
        customers = self.customers().filter(lit(self.product_count > 0))
        return self._children(
            customers, "customer_id", "order_id", *ORDERS_PER_CUSTOMER
        ).select(
            "order_id",
            "customer_id",
            shift_date(
                "signup_date", rng.integer("ordered", *DAYS_TO_ORDER), cap=LAST_ORDER
            ).alias("order_date"),
            rng.choice("status", statuses).alias("status"),
            col("country").alias("shipping_country"),
        )

    def order_items(self) -> DataFrame:
        rng = KeyedRandom("item_id", self.seed)
        items = self._children(self.orders(), "order_id", "item_id", *LINES_PER_ORDER)
        return items.withColumn(
            "product_id", rng.integer("product", 1, max(self.product_count, 1))
        ).select(
            "item_id",
            "order_id",
            "product_id",
            rng.integer("quantity", *QUANTITY).alias("quantity"),
            self._price().alias("unit_price"),
        )

    def returns(self) -> DataFrame:
        rng = KeyedRandom("order_id", self.seed)
        returned_orders = self.orders().filter(
            (col("status") == COMPLETED) & (rng.fraction("return") < RETURN_RATE)
        )
        return returned_orders.select(
            col("order_id").alias("return_id"),
            "order_id",
            rng.choice("reason", RETURN_REASONS).alias("reason"),
            shift_date("order_date", rng.integer("returned", *DAYS_TO_RETURN)).alias(
                "return_date"
            ),
        )

    def as_shop(self) -> Shop:
        """Return the five tables as a ``Shop`` that can be used as a job source, without writing them."""
        return Shop(
            self.spark,
            shop_customers=self.customers(),
            shop_products=self.products(),
            shop_orders=self.orders(),
            shop_order_items=self.order_items(),
            shop_returns=self.returns(),
        )

    def write(self, output: str | None) -> tuple[Shop, DataFrame]:
        """Overwrite the tables in ``output``. Returns them and their row counts, which are saved as ``load_report``."""
        with new_version(self.spark, output, SHOP_TABLES) as version:
            written_shop = write_shop(self.as_shop(), version)
            return written_shop, version.write(
                LOAD_REPORT, table_row_counts(self.spark, written_shop)
            )

    def _ids(self, id_col: str, count: int) -> DataFrame:
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism, count // _IDS_PER_TASK
        )
        return self.spark.range(1, count + 1, numPartitions=num_partitions).toDF(id_col)

    def _price(self) -> Column:
        cents = KeyedRandom("product_id", self.seed).integer("price", *PRICE_CENTS)
        return (cents.cast(MONEY) / 100).cast(MONEY)

    def _children(
        self,
        parents: DataFrame,
        parent_id: str,
        child_id: str,
        min_count: int,
        max_count: int,
    ) -> DataFrame:
        count = KeyedRandom(parent_id, self.seed).integer(
            f"{child_id} count", min_count, max_count
        )
        first_id = (col(parent_id) - 1) * max_count + 1
        return parents.filter(count > 0).withColumn(
            child_id, explode(sequence(first_id, first_id + count - 1))
        )


def write_synthetic_shop(
    spark: SparkSession,
    output: str,
    customers: int = 300,
    products: int = 50,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write five related synthetic tables at the given size and return their row counts."""
    _, row_counts = SyntheticShop(spark, customers, products, seed).write(output)
    return row_counts


def generate_shop_dataset(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a synthetic shop with the same customer and product counts as ``source`` and return its order items.

    Each item is denormalized with its order, customer, product and return columns, read from the written
    tables. Row counts are saved alongside the tables as ``load_report``.
    """
    written_shop, _ = SyntheticShop.sized_like(open_shop(spark, source), seed).write(
        output
    )
    orders = written_shop.orders.join(
        written_shop.customers.drop("name"), "customer_id"
    )
    return (
        written_shop.order_items.join(written_shop.products.drop("name"), "product_id")
        .join(orders.join(written_shop.returns, "order_id", "left"), "order_id")
        .select(
            "item_id",
            "order_id",
            "customer_id",
            "country",
            "signup_date",
            "order_date",
            "status",
            "shipping_country",
            "product_id",
            "price",
            "cost",
            "quantity",
            "unit_price",
            "return_date",
        )
    )


def generate_products(
    spark: SparkSession, source: Source, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate the products table of a synthetic shop sized like ``source``, without writing it."""
    return SyntheticShop.sized_like(open_shop(spark, source), seed).products()


def generate_customers(
    spark: SparkSession, source: Source, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate the customers table of a synthetic shop sized like ``source``, without writing it."""
    return SyntheticShop.sized_like(open_shop(spark, source), seed).customers()


def generate_orders(
    spark: SparkSession, source: Source, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate the orders table of a synthetic shop sized like ``source``, without writing it."""
    return SyntheticShop.sized_like(open_shop(spark, source), seed).orders()


def generate_order_items(
    spark: SparkSession, source: Source, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate the order items table of a synthetic shop sized like ``source``, without writing it."""
    return SyntheticShop.sized_like(open_shop(spark, source), seed).order_items()


def generate_returns(
    spark: SparkSession, source: Source, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate the returns table of a synthetic shop sized like ``source``, without writing it."""
    return SyntheticShop.sized_like(open_shop(spark, source), seed).returns()
