"""Declarative specifications of the eight marketplace tables.

Table knowledge is data: each ``TableSpec`` names the de-duplication key, filled defaults,
the surrogate key it numbers, the foreign keys it maps, the columns read as integers, the load
key and the warehouse table it feeds. The jobs in ``tidyload.plans`` are written against these
specs, never against a particular table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class TableSpec:
    source: str
    target: str
    dedup_key: tuple[str, ...] | None  # None: whole-row de-duplication
    surrogate: tuple[str, str] | None = None  # (column, entity) numbered by this table
    foreign: tuple[tuple[str, str], ...] = ()  # (column, entity) mapped from other tables
    fills: dict = field(default_factory=dict)
    integer_columns: tuple[str, ...] = ()  # text columns read as their integer value
    integer_before_dedup: bool = False
    load_key: tuple[str, ...] = ()
    replace_key: tuple[str, ...] = ()  # an update replaces all rows that share it; by default the load key
    identity: str | None = None
    drop_on_load: tuple[str, ...] = ()
    parents: tuple[tuple[str, str, str], ...] = ()  # (column, parent source, parent column)

    @property
    def export(self) -> str:
        """Name of the warehouse table's export: ``dw_orders`` for ``src_orders``."""
        return self.source.replace("src_", "dw_", 1)

    @property
    def replaced_by(self) -> tuple[str, ...]:
        return self.replace_key or self.load_key

    @property
    def entity_columns(self) -> dict[str, str]:
        out = {}
        if self.surrogate:
            out[self.surrogate[0]] = self.surrogate[1]
        for c, e in self.foreign:
            out[c] = e
        return out


CUSTOMERS = TableSpec(
    source="src_customers",
    target="customers",
    dedup_key=("customer_id",),
    surrogate=("customer_id", "customer"),
    integer_columns=("customer_zip_code_prefix",),
    load_key=("customer_id",),
    drop_on_load=("customer_unique_id",),
)
ORDERS = TableSpec(
    source="src_orders",
    target="orders",
    dedup_key=("order_id", "customer_id"),
    surrogate=("order_id", "order"),
    foreign=(("customer_id", "customer"),),
    load_key=("order_id",),
    parents=(("customer_id", "src_customers", "customer_id"),),
)
ORDER_ITEMS = TableSpec(
    source="src_order_items",
    target="orderItems",
    dedup_key=("order_id", "order_item_id"),
    foreign=(("order_id", "order"), ("product_id", "product"), ("seller_id", "seller")),
    load_key=("order_id", "order_item_id"),
    replace_key=("order_id",),
    identity="order_index",
    parents=(
        ("order_id", "src_orders", "order_id"),
        ("product_id", "src_products", "product_id"),
        ("seller_id", "src_sellers", "seller_id"),
    ),
)
ORDER_PAYMENTS = TableSpec(
    source="src_order_payments",
    target="orderPayments",
    dedup_key=None,
    foreign=(("order_id", "order"),),
    load_key=("order_id",),
    identity="payment_id",
    parents=(("order_id", "src_orders", "order_id"),),
)
ORDER_REVIEWS = TableSpec(
    source="src_order_reviews",
    target="orderReviews",
    dedup_key=("review_id",),
    surrogate=("review_id", "review"),
    foreign=(("order_id", "order"),),
    load_key=("review_id",),
    parents=(("order_id", "src_orders", "order_id"),),
)
PRODUCTS = TableSpec(
    source="src_products",
    target="products",
    dedup_key=("product_id",),
    surrogate=("product_id", "product"),
    fills={"product_category_name": "N/A", "product_weight_g": 0.0},
    load_key=("product_id",),
)
SELLERS = TableSpec(
    source="src_sellers",
    target="sellers",
    dedup_key=("seller_id",),
    surrogate=("seller_id", "seller"),
    fills={"seller_city": "N/A", "seller_state": "N/A"},
    load_key=("seller_id",),
)
GEOLOCATION = TableSpec(
    source="src_geolocation",
    target="geoLocations",
    dedup_key=("geolocation_zip_code_prefix",),
    integer_columns=("geolocation_zip_code_prefix",),
    integer_before_dedup=True,
    load_key=("geolocation_zip_code_prefix",),
)

# The eight tables in the order the transform handles them; parents before children.
SPECS: dict[str, TableSpec] = {
    s.source: s
    for s in (CUSTOMERS, PRODUCTS, SELLERS, ORDERS, ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS, GEOLOCATION)
}
SOURCE_TABLES = tuple(SPECS)

# Which source table numbers each entity, and by which column.
ENTITY_SOURCES: dict[str, tuple[str, str]] = {
    "customer": ("src_customers", "customer_id"),
    "order": ("src_orders", "order_id"),
    "product": ("src_products", "product_id"),
    "seller": ("src_sellers", "seller_id"),
    "review": ("src_order_reviews", "review_id"),
}

# Warehouse load order: parents first, then children (order lines and payments number an
# identity column).
LOAD_ORDER = (
    "src_products",
    "src_customers",
    "src_orders",
    "src_sellers",
    "src_order_items",
    "src_order_payments",
    "src_order_reviews",
    "src_geolocation",
)

# The declared schema of each source, as the operational systems export it.
SOURCE_SCHEMAS: dict[str, str] = {
    "src_customers": "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
    "customer_city string, customer_state string",
    "src_orders": "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
    "order_approved_at string, order_delivered_customer_date string, order_estimated_delivery_date string, "
    "ingest_ts timestamp_ntz",
    "src_order_items": "order_id string, order_item_id bigint, product_id string, seller_id string, "
    "shipping_limit_date string, price double, freight_value double, ingest_ts timestamp_ntz",
    "src_order_payments": "order_id string, payment_sequential bigint, payment_type string, "
    "payment_installments bigint, payment_value double",
    "src_order_reviews": "review_id string, order_id string, review_score bigint, review_comment_title string, "
    "review_comment_message string, review_creation_date string, review_answer_timestamp string",
    "src_products": "product_id string, product_category_name string, product_name_length bigint, "
    "product_description_length bigint, product_photos_qty bigint, product_weight_g double, "
    "product_length_cm double, product_height_cm double, product_width_cm double",
    "src_sellers": "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string",
    "src_geolocation": "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, "
    "geolocation_city string, geolocation_state string",
}

# Text timestamp columns of the orders export.
ORDER_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


_TYPES = {
    "string": StringType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "timestamp_ntz": TimestampNTZType(),
}


def declared_schema(table: str) -> StructType:
    """The declared schema of a source as a ``StructType`` (no Spark session needed)."""
    fields = []
    for part in SOURCE_SCHEMAS[table].split(","):
        name, typ = part.strip().split(" ", 1)
        fields.append(StructField(name, _TYPES[typ.strip()], True))
    return StructType(fields)
