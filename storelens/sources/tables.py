"""Typed tables of the shop, read with their declared schemas.

Reading with a declared schema (rather than trusting whatever the files carry) makes a
mistyped export fail loudly at scan time, and lets Spark prune columns and push filters into
the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "departments": "department_id BIGINT, department_name STRING",
    "categories": "category_id BIGINT, category_department_id BIGINT, category_name STRING",
    "product_text": "value STRING",
    "shop_orders": (
        "order_id BIGINT, order_date BIGINT, order_customer_id BIGINT, order_status STRING"
    ),
    "order_text": "file STRING, value STRING",
    "order_items": (
        "order_item_id BIGINT, order_item_order_id BIGINT, order_item_product_id BIGINT, "
        "order_item_quantity INT, order_item_subtotal DOUBLE, order_item_product_price FLOAT"
    ),
    "log_lines": "file STRING, line_no BIGINT, line STRING",
    "product_listings": "listing_id BIGINT, listed_at BIGINT, value STRING",
    "payment_attempts": (
        "attempt_id BIGINT, attempt_order_id BIGINT, attempted_at BIGINT, card_country STRING, "
        "ship_country STRING, result STRING"
    ),
}

# Avro is built into Spark but not always registered under its short name.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` from ``data_dir`` (``<data_dir>/<name>.<fmt>``), ``fmt`` being
    ``parquet`` or ``avro``.

    Known shop tables are read with their declared schema; other tables as stored.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    if fmt == "avro":
        return reader.format(AVRO_FORMAT).load(table_path(data_dir, name, fmt))
    return reader.format(fmt).load(table_path(data_dir, name, fmt))


def scan_avro(spark: SparkSession, path: str) -> DataFrame:
    """Read Avro container files with the schema embedded in them."""
    return spark.read.format(AVRO_FORMAT).load(path)
