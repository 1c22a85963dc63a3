"""Writers for report results: delimited text and compressed Parquet."""

from storelens.sinks.writers import (
    sink_delimited,
    sink_parquet,
    sink_text_lines,
)

__all__ = ["sink_delimited", "sink_parquet", "sink_text_lines"]
