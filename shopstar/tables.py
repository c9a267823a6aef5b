"""Descriptions of the nine marketplace source tables and their staging rules.

Every table is described once, as data: its declared schema, its key, the
columns staging requires, the length limits staging enforces, which money
columns become ``decimal(10,2)``, how a stored row is merged with the batch
and which columns move ``updated_at``.  The staging build, the validation
reports and the CSV extract are all driven by these descriptions, so a rule
lives in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S, L, I, D, TS, DT = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.TimestampNTZType(),
    T.DateType(),
)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", L),
        ("geolocation_lat", D),
        ("geolocation_lng", D),
        ("geolocation_city", S),
        ("geolocation_state", S),
    ),
    "product_category_name_translation": _schema(
        ("product_category_name", S),
        ("product_category_name_english", S),
    ),
    "customers": _schema(
        ("customer_id", S),
        ("customer_unique_id", S),
        ("customer_zip_code_prefix", L),
        ("customer_city", S),
        ("customer_state", S),
    ),
    "sellers": _schema(
        ("seller_id", S),
        ("seller_zip_code_prefix", L),
        ("seller_city", S),
        ("seller_state", S),
    ),
    "products": _schema(
        ("product_id", S),
        ("product_category_name", S),
        ("product_name_length", D),
        ("product_description_length", D),
        ("product_photos_qty", D),
        ("product_weight_g", D),
        ("product_length_cm", D),
        ("product_height_cm", D),
        ("product_width_cm", D),
    ),
    "shop_orders": _schema(
        ("order_id", S),
        ("customer_id", S),
        ("order_status", S),
        ("order_purchase_timestamp", TS),
        ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS),
        ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", DT),
    ),
    "order_items": _schema(
        ("order_id", S),
        ("order_item_id", I),
        ("product_id", S),
        ("seller_id", S),
        ("shipping_limit_date", TS),
        ("price", D),
        ("freight_value", D),
    ),
    "order_payments": _schema(
        ("order_id", S),
        ("payment_sequential", I),
        ("payment_type", S),
        ("payment_installments", I),
        ("payment_value", D),
    ),
    "order_reviews": _schema(
        ("review_id", S),
        ("order_id", S),
        ("review_score", I),
        ("review_comment_title", S),
        ("review_comment_message", S),
        ("review_creation_date", TS),
    ),
}

# Extraction classes: master tables are always taken in full, order tables
# incrementally (new orders and their children).
MASTER_TABLES = (
    "geolocation",
    "product_category_name_translation",
    "customers",
    "sellers",
    "products",
)
ORDER_TABLES = ("shop_orders", "order_items", "order_payments", "order_reviews")
SOURCE_TABLES = MASTER_TABLES + ORDER_TABLES
CHILD_TABLES = ("order_items", "order_payments", "order_reviews")

PRODUCT_MEASURES = (
    "product_name_length",
    "product_description_length",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

# Decimal money columns hold at most this absolute value (decimal(10,2)).
MONEY_LIMIT = 100_000_000


@dataclass(frozen=True)
class StagingSpec:
    """How one source table becomes its staging table.

    ``merge`` is ``"always"`` (overwrite and always touch ``updated_at``),
    ``"tracked"`` (overwrite; touch only when a tracked column changes between
    two non-null values) or ``"insert_only"`` (stored keys are never changed).
    ``dedup`` is ``None``, ``"exact"`` (collapse identical rows; two different
    rows with one key fail the run), ``"exact_keep"`` (collapse identical rows)
    or ``("first", order_col, tie_col)`` (keep the row with the earliest
    ``order_col``, nulls last).
    """

    name: str
    source: str
    key: tuple[str, ...]
    columns: tuple[str, ...]
    required: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    money: tuple[str, ...] = ()
    merge: str = "tracked"
    tracked: tuple[str, ...] = ()
    dedup: object = None
    zip_column: str | None = None


STAGING_SPECS: dict[str, StagingSpec] = {
    spec.name: spec
    for spec in (
        StagingSpec(
            name="stg_category_translation",
            source="product_category_name_translation",
            key=("product_category_name",),
            columns=("product_category_name", "product_category_name_english"),
            lengths={"product_category_name": 255, "product_category_name_english": 255},
            merge="always",
        ),
        StagingSpec(
            name="stg_geolocation",
            source="geolocation",
            key=("geolocation_zip_code_prefix",),
            columns=(
                "geolocation_zip_code_prefix",
                "geolocation_lat",
                "geolocation_lng",
                "geolocation_city",
                "geolocation_state",
            ),
            lengths={
                "geolocation_zip_code_prefix": 20,
                "geolocation_city": 100,
                "geolocation_state": 100,
            },
            merge="always",
            zip_column="geolocation_zip_code_prefix",
        ),
        StagingSpec(
            name="stg_customers",
            source="customers",
            key=("customer_id",),
            columns=(
                "customer_id",
                "customer_unique_id",
                "customer_zip_code_prefix",
                "customer_city",
                "customer_state",
            ),
            required=("customer_unique_id",),
            lengths={
                "customer_id": 100,
                "customer_unique_id": 100,
                "customer_zip_code_prefix": 20,
                "customer_city": 100,
                "customer_state": 100,
            },
            tracked=("customer_city", "customer_state"),
            zip_column="customer_zip_code_prefix",
        ),
        StagingSpec(
            name="stg_orders",
            source="shop_orders",
            key=("order_id",),
            columns=(
                "order_id",
                "customer_id",
                "order_status",
                "order_purchase_timestamp",
                "order_approved_at",
                "order_delivered_carrier_date",
                "order_delivered_customer_date",
                "order_estimated_delivery_date",
            ),
            required=("customer_id", "order_status", "order_purchase_timestamp"),
            lengths={"order_id": 50, "order_status": 50, "customer_id": 100},
            tracked=("order_status",),
            dedup="exact",
        ),
        StagingSpec(
            name="stg_products",
            source="products",
            key=("product_id",),
            columns=("product_id", "product_category_name") + PRODUCT_MEASURES,
            lengths={"product_id": 100, "product_category_name": 255},
            tracked=(
                "product_weight_g",
                "product_length_cm",
                "product_height_cm",
                "product_width_cm",
            ),
        ),
        StagingSpec(
            name="stg_sellers",
            source="sellers",
            key=("seller_id",),
            columns=("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
            lengths={
                "seller_id": 100,
                "seller_zip_code_prefix": 20,
                "seller_city": 100,
                "seller_state": 100,
            },
            tracked=("seller_city", "seller_state"),
            zip_column="seller_zip_code_prefix",
        ),
        StagingSpec(
            name="stg_order_payments",
            source="order_payments",
            key=("order_id", "payment_sequential"),
            columns=(
                "order_id",
                "payment_sequential",
                "payment_type",
                "payment_installments",
                "payment_value",
            ),
            required=("payment_type", "payment_value"),
            lengths={"order_id": 50, "payment_type": 50},
            money=("payment_value",),
            merge="insert_only",
            dedup="exact_keep",
        ),
        StagingSpec(
            name="stg_order_items",
            source="order_items",
            key=("order_id", "order_item_id"),
            columns=(
                "order_id",
                "order_item_id",
                "product_id",
                "seller_id",
                "shipping_limit_date",
                "price",
                "freight_value",
            ),
            required=("seller_id", "price"),
            lengths={"order_id": 50, "product_id": 100, "seller_id": 100},
            money=("price", "freight_value"),
            tracked=("price", "freight_value"),
            dedup=("first", "shipping_limit_date", None),
        ),
        StagingSpec(
            name="stg_order_reviews",
            source="order_reviews",
            key=("review_id",),
            columns=(
                "review_id",
                "order_id",
                "review_score",
                "review_comment_title",
                "review_comment_message",
                "review_creation_date",
            ),
            lengths={"review_id": 100, "order_id": 50, "review_comment_title": 255},
            tracked=("review_score",),
            dedup=("first", "review_creation_date", "order_id"),
        ),
    )
}

# Staging builds run in this order: parents before children.
STAGING_ORDER = tuple(STAGING_SPECS)

STAGING_BY_SOURCE = {spec.source: spec for spec in STAGING_SPECS.values()}

# Source-level natural keys, as the source declares them (used by the
# duplicate-key report; staging may key a table differently).
SOURCE_KEYS: dict[str, tuple[str, ...]] = {
    "geolocation": ("geolocation_zip_code_prefix",),
    "product_category_name_translation": ("product_category_name",),
    "customers": ("customer_id",),
    "sellers": ("seller_id",),
    "products": ("product_id",),
    "shop_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id", "order_id"),
}

# Foreign keys between source tables: (child, column, parent, parent column).
SOURCE_REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("products", "product_category_name", "product_category_name_translation", "product_category_name"),
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
)

# The seven order status codes the star knows, with their descriptions.
ORDER_STATUSES: tuple[tuple[str, str], ...] = (
    ("created", "Order created but not yet approved"),
    ("approved", "Payment approved"),
    ("processing", "Order being processed"),
    ("shipped", "Order shipped to carrier"),
    ("delivered", "Order delivered to customer"),
    ("canceled", "Order canceled"),
    ("unavailable", "Product unavailable"),
)

# Timestamp and date columns whose calendar day needs a date key.
DATED_COLUMNS: dict[str, tuple[str, ...]] = {
    "shop_orders": (
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "order_items": ("shipping_limit_date",),
    "order_reviews": ("review_creation_date",),
}

# Default calendar: 29,220 days from 1998-01-01 (to 2077-12-31).
CALENDAR_START = "1998-01-01"
CALENDAR_DAYS = 29220
