"""Entities, their cleaning rules and the declared table schemas.

An entity is described once: which delivered tables make it up, which rule
cleans each field, its key and the attributes its change hash tracks.  The
bronze, silver and gold loads are generic functions driven by these specs.

Cleaning rules:
  upper    text, upper-cased (full Unicode mapping, no trimming), NULL -> 'N/A'
  text     text with its case kept, NULL -> 'N/A'
  double   strict cast to double, NULL -> 0
  integer  strict cast to a whole number, halves away from zero, NULL -> 0
  date     lenient date reading, NULL or unreadable -> NULL
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

RULE_TYPES = {
    "upper": StringType(),
    "text": StringType(),
    "double": DoubleType(),
    "integer": LongType(),
    "date": DateType(),
}

# Columns every delivered row carries besides its business fields.
FILE_COLUMN = "src_file"
ARRIVAL_COLUMN = "landed_at"
DELIVERY_COLUMNS = (FILE_COLUMN, ARRIVAL_COLUMN)


@dataclass(frozen=True)
class Entity:
    name: str
    feeds: tuple[str, ...]
    fields: tuple[tuple[str, str], ...]
    key: str | None = None
    tracked: tuple[str, ...] = ()

    @property
    def field_names(self) -> list[str]:
        return [name for name, _ in self.fields]

    @property
    def attributes(self) -> list[str]:
        return [name for name, _ in self.fields if name != self.key]

    def rule(self, field: str) -> str:
        return dict(self.fields)[field]

    def silver_schema(self) -> StructType:
        return StructType(
            [StructField(n, RULE_TYPES[r]) for n, r in self.fields]
            + [StructField("created_at", TimestampNTZType())]
        )

    def dimension_schema(self) -> StructType:
        return StructType(
            [StructField(n, RULE_TYPES[r]) for n, r in self.fields]
            + [StructField("hash_diff", StringType()), StructField("updated_at", TimestampNTZType())]
        )


CUSTOMERS = Entity(
    name="customers",
    feeds=("customer_feed",),
    fields=(
        ("customer_id", "upper"),
        ("company_name", "upper"),
        ("contact_name", "upper"),
        ("contact_title", "upper"),
        ("address", "upper"),
        ("city", "upper"),
        ("postal_code", "upper"),
        ("country", "upper"),
        ("phone", "upper"),
        ("fax", "upper"),
    ),
    key="customer_id",
    # All nine attributes, in table order.
    tracked=(
        "company_name", "contact_name", "contact_title", "address", "city",
        "postal_code", "country", "phone", "fax",
    ),
)

PRODUCTS = Entity(
    name="products",
    feeds=("product_feed", "product_feed_legacy"),
    fields=(
        ("product_id", "text"),
        ("product_name", "upper"),
        ("supplier_id", "text"),
        ("category_id", "text"),
        ("quantity_per_unit", "text"),
        ("unit_price", "double"),
        ("units_in_stock", "integer"),
        ("units_on_order", "integer"),
        ("reorder_level", "integer"),
        ("discontinued", "upper"),
    ),
    key="product_id",
    # Only these five, in this order: quantity_per_unit and the three stock
    # counts are written by an update but never compared.
    tracked=("product_name", "supplier_id", "category_id", "unit_price", "discontinued"),
)

ORDERS = Entity(
    name="orders",
    feeds=("order_feed",),
    fields=(
        ("order_id", "text"),
        ("customer_id", "text"),
        ("employee_id", "text"),
        ("order_date", "date"),
        ("required_date", "date"),
        ("shipped_date", "date"),
        ("ship_via", "text"),
        ("freight", "double"),
        ("ship_name", "upper"),
        ("ship_address", "upper"),
        ("ship_city", "upper"),
        ("ship_postal_code", "text"),
        ("ship_country", "upper"),
    ),
)

ORDER_DETAILS = Entity(
    name="order_details",
    feeds=("order_detail_feed",),
    fields=(
        ("order_id", "text"),
        ("product_id", "text"),
        ("unit_price", "double"),
        ("quantity", "integer"),
        ("discount", "double"),
    ),
)

ENTITIES = {e.name: e for e in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_DETAILS)}

BRONZE_SCHEMA = StructType(
    [
        StructField("raw", VariantType()),
        StructField("filename", StringType()),
        StructField("created_at", TimestampNTZType()),
    ]
)

CALENDAR_SCHEMA = StructType(
    [
        StructField("date_key", LongType()),
        StructField("full_date", DateType()),
        StructField("year", LongType()),
        StructField("quarter", LongType()),
        StructField("month", LongType()),
        StructField("month_name", StringType()),
        StructField("week", LongType()),
        StructField("day_of_month", LongType()),
        StructField("day_of_week", LongType()),
        StructField("day_name", StringType()),
        StructField("is_weekend", BooleanType()),
    ]
)

FACT_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("product_id", StringType()),
        StructField("date_key", LongType()),
        StructField("unit_price", DoubleType()),
        StructField("quantity", LongType()),
        StructField("discount", DoubleType()),
        StructField("gross_amount", DoubleType()),
        StructField("net_amount", DoubleType()),
        StructField("created_at", TimestampNTZType()),
    ]
)


# Delivered file schemas, declared for streams (a stream never infers one).
_TYPE_NAMES = {
    "string": StringType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "float": FloatType(),
    "boolean": BooleanType(),
    "timestamp_ntz": TimestampNTZType(),
}


def _delivered(fields: str) -> StructType:
    pairs = [f.split() for f in (fields + ", src_file string, landed_at timestamp_ntz").split(",")]
    return StructType([StructField(name, _TYPE_NAMES[type_name]) for name, type_name in pairs])


DELIVERED_SCHEMAS = {
    "customer_feed": _delivered(
        "customer_id string, company_name string, contact_name string, contact_title string, address string, "
        "city string, postal_code string, country string, phone string, fax string"
    ),
    "product_feed": _delivered(
        "product_id bigint, product_name string, supplier_id bigint, category_id bigint, quantity_per_unit string, "
        "unit_price double, units_in_stock int, units_on_order int, reorder_level int, discontinued boolean"
    ),
    "product_feed_legacy": _delivered(
        "product_id string, product_name string, supplier_id string, category_id string, quantity_per_unit string, "
        "unit_price string, units_in_stock string, units_on_order string, reorder_level string, discontinued string"
    ),
    "order_feed": _delivered(
        "order_id bigint, customer_id string, employee_id bigint, order_date string, required_date string, "
        "shipped_date string, ship_via bigint, freight double, ship_name string, ship_address string, "
        "ship_city string, ship_postal_code string, ship_country string"
    ),
    "order_detail_feed": _delivered(
        "order_id bigint, product_id bigint, unit_price double, quantity int, discount float"
    ),
}

# The stage folder each exporter lands its files under.
STAGE_FOLDERS = {
    "customer_feed": "customers",
    "product_feed": "products",
    "product_feed_legacy": "products_legacy",
    "order_feed": "orders",
    "order_detail_feed": "order_details",
}
