"""Plan shapes that matter on large inputs: pruned scans, partial aggregation before joins,
a broadcast block index instead of a shuffle of all log lines, one parse per raw line."""

from __future__ import annotations

import contextlib
import io

from storelens.operators import logs, revenue
from storelens.plans import inputs


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_daily_revenue_prunes_and_preaggregates(spark, sf001):
    text = plan(revenue.daily_revenue(inputs.shop_orders(spark, sf001),
                                      inputs.order_items(spark, sf001)))
    assert "ReadSchema: struct<order_item_order_id:bigint,order_item_subtotal:double>" in text
    assert "ReadSchema: struct<order_id:bigint,order_date:bigint,order_status:string>" in text
    assert "partial_sum" in text
    assert "count(distinct" not in text.lower()


def test_log_search_joins_lines_to_a_broadcast_index(spark, sf001):
    text = plan(logs.log_search(inputs.log_lines(spark, sf001), "payment"))
    tree = text.split("\n\n")[0]
    assert "BroadcastHashJoin LeftOuter BuildRight" in tree
    # The only scan of the log lines feeds the join directly: no shuffle of all lines.
    lines_scan = [ln for ln in tree.splitlines() if "Scan parquet" in ln]
    assert len(lines_scan) == 1
    join_at = next(i for i, ln in enumerate(tree.splitlines()) if "BroadcastHashJoin" in ln)
    assert "Scan parquet" in tree.splitlines()[join_at + 1]


def test_log_summary_counts_lines_without_their_text(spark, sf001):
    text = plan(logs.log_file_summary(inputs.log_lines(spark, sf001), "payment"))
    assert "ReadSchema: struct<file:string,line_no:bigint>" in text


def test_order_dump_is_parsed_once(spark, sf001):
    text = plan(inputs.text_orders(spark, sf001))
    assert text.count("split(") <= 2
    assert "Generate" in text
