"""Column-level helpers. Every function returns a ``Column`` built from Spark built-ins."""

from storelens.functions.dates import (
    epoch_ms_to_date,
    epoch_ms_to_local,
    epoch_ms_to_utc,
    year_month_key,
)
from storelens.functions.money import money
from storelens.functions.text import (
    csv_field,
    csv_line,
    field,
    is_decimal_text,
    is_int32_text,
    is_int64_text,
    split_fields,
    strip_one_cr,
)

__all__ = [
    "csv_field",
    "csv_line",
    "epoch_ms_to_date",
    "epoch_ms_to_local",
    "epoch_ms_to_utc",
    "field",
    "is_decimal_text",
    "is_int32_text",
    "is_int64_text",
    "money",
    "split_fields",
    "strip_one_cr",
    "year_month_key",
]
