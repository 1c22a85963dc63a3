"""Readers for the shop's exports and logs."""

from storelens.sources.orders_text import ingest_orders, parse_order_text
from storelens.sources.products_text import ingest_products, parse_product_text
from storelens.sources.tables import read_table, scan_avro
from storelens.sources.text import scan_text, scan_text_tree

__all__ = [
    "ingest_orders",
    "ingest_products",
    "parse_order_text",
    "parse_product_text",
    "read_table",
    "scan_avro",
    "scan_text",
    "scan_text_tree",
]
