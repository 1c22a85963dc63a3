"""Incremental and streaming versions of the ingest, revenue and log search jobs.

Every job is a Structured Streaming query with its progress (and, where it keeps any, its
state) in a checkpoint folder. Results are written per micro-batch into a folder named after
the batch id and replaced as a whole, so a batch that is replayed after a failure overwrites
its own earlier attempt instead of adding to it: output is exactly-once even though
``foreachBatch`` itself is at-least-once.
"""

from storelens.streaming.batches import read_batches
from storelens.streaming.ingest import start_order_ingest
from storelens.streaming.logs import (
    start_error_windows,
    start_incremental_log_search,
    start_log_search,
)
from storelens.streaming.payments import start_paid_orders
from storelens.streaming.prices import start_price_history
from storelens.streaming.revenue import start_daily_revenue

__all__ = [
    "read_batches",
    "start_daily_revenue",
    "start_error_windows",
    "start_incremental_log_search",
    "start_log_search",
    "start_order_ingest",
    "start_paid_orders",
    "start_price_history",
]
