"""Entity definitions: column lists, types, keys, value domains and tracked columns.

Each entity is declared once here and used by the readers, the cleaning
steps, the history merge and the quality rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
WIDE_MONEY = T.DecimalType(22, 2)
LINE_MONEY = T.DecimalType(24, 2)

# Lineage columns appended to every raw table, in stored order.
LINEAGE_COLUMNS = ("ingested_at", "batch_id", "source_system", "raw_payload")

# Accepted values of the enumerated columns.
CUSTOMER_STATUSES = ("active", "inactive", "churned")
PRODUCT_STATUSES = ("active", "inactive", "discontinued")
ORDER_STATUSES = ("pending", "paid", "shipped", "completed", "cancelled", "refunded")
PAYMENT_METHODS = ("credit_card", "bank_transfer", "e_wallet", "cod")
# Order statuses that count as revenue.
RECOGNISED_STATUSES = ("paid", "shipped", "completed")

BATCH_PREFIX = "api_ingestion_"


@dataclass(frozen=True)
class Entity:
    """One source entity: its endpoint name, raw schema, key and staged form."""

    name: str
    key: str
    raw_fields: tuple[tuple[str, T.DataType], ...]
    staged_columns: tuple[str, ...]
    tracked: tuple[str, ...] = ()

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def raw_columns(self) -> tuple[str, ...]:
        return tuple(n for n, _ in self.raw_fields) + LINEAGE_COLUMNS

    @property
    def record_schema(self) -> T.StructType:
        """Typed record as the source sends it (without lineage)."""
        return T.StructType([T.StructField(n, t, True) for n, t in self.raw_fields])

    @property
    def raw_schema(self) -> T.StructType:
        lineage = [
            T.StructField("ingested_at", T.TimestampType(), True),
            T.StructField("batch_id", T.StringType(), True),
            T.StructField("source_system", T.StringType(), True),
            T.StructField("raw_payload", T.StringType(), True),
        ]
        return T.StructType(list(self.record_schema.fields) + lineage)


S, TS, INT = T.StringType(), T.TimestampType(), T.IntegerType()

CUSTOMERS = Entity(
    name="customers",
    key="customer_id",
    raw_fields=(
        ("customer_id", S), ("customer_name", S), ("email", S), ("phone", S), ("city", S),
        ("country", S), ("customer_status", S), ("created_at", TS), ("updated_at", TS),
    ),
    staged_columns=(
        "customer_id", "customer_name", "email", "phone", "city", "country",
        "customer_status", "created_at", "updated_at", "ingested_at",
    ),
    tracked=("city", "country", "customer_status", "email"),
)

PRODUCTS = Entity(
    name="products",
    key="product_id",
    raw_fields=(
        ("product_id", S), ("product_name", S), ("category", S), ("brand", S),
        ("unit_price", MONEY), ("cost", MONEY), ("product_status", S),
        ("created_at", TS), ("updated_at", TS),
    ),
    staged_columns=(
        "product_id", "product_name", "category", "brand", "unit_price", "cost",
        "product_status", "created_at", "updated_at", "ingested_at",
    ),
    tracked=("category", "brand", "unit_price", "cost", "product_status"),
)

ORDERS = Entity(
    name="orders",
    key="order_id",
    raw_fields=(
        ("order_id", S), ("customer_id", S), ("order_date", TS), ("order_status", S),
        ("payment_method", S), ("shipping_city", S), ("shipping_country", S),
        ("subtotal", MONEY), ("discount_amount", MONEY), ("shipping_fee", MONEY),
        ("total_amount", MONEY), ("created_at", TS), ("updated_at", TS),
    ),
    staged_columns=(
        "order_id", "customer_id", "order_date", "order_timestamp", "order_status",
        "payment_method", "shipping_city", "shipping_country", "subtotal",
        "discount_amount", "shipping_fee", "total_amount", "created_at", "updated_at",
        "ingested_at",
    ),
)

ORDER_ITEMS = Entity(
    name="order_items",
    key="order_item_id",
    raw_fields=(
        ("order_item_id", S), ("order_id", S), ("product_id", S), ("quantity", INT),
        ("unit_price", MONEY), ("discount_amount", MONEY), ("line_amount", MONEY),
        ("created_at", TS), ("updated_at", TS),
    ),
    staged_columns=(
        "order_item_id", "order_id", "product_id", "quantity", "unit_price",
        "discount_amount", "line_amount", "calculated_line_amount", "line_amount_diff",
        "created_at", "updated_at", "ingested_at",
    ),
)

ENTITIES = {e.name: e for e in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)}

# History (type 2) columns appended to the staged columns of customers and products.
HISTORY_COLUMNS = ("scd_id", "valid_from", "valid_to")

LOAD_RUNS_SCHEMA = T.StructType([
    T.StructField("batch_id", S, True),
    T.StructField("load_mode", S, True),
    T.StructField("started_at", TS, True),
    T.StructField("finished_at", TS, True),
    T.StructField("run_status", S, True),
])


def history_columns(entity: Entity) -> tuple[str, ...]:
    return entity.staged_columns + HISTORY_COLUMNS
