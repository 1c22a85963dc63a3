"""What the jobs leave in their output folder: number of files, codec, order, rejects, totals."""

from __future__ import annotations

import glob
import tempfile

import pyarrow.parquet as pq

from storelens.plans import logs, products, revenue


def one_file(folder: str, pattern: str) -> str:
    (path,) = glob.glob(f"{folder}/{pattern}")
    return path


def codec(path: str) -> str:
    return pq.ParquetFile(path).metadata.row_group(0).column(0).compression


def test_daily_revenue_report_publishes_three_forms_and_overwrites(spark, sf001):
    out = tempfile.mkdtemp(prefix="report-")
    for _ in range(2):
        rows = revenue.daily_revenue_report(spark, sf001, out).collect()
    assert codec(one_file(f"{out}/gzip", "*.parquet")) == "GZIP"
    assert codec(one_file(f"{out}/snappy", "*.parquet")) == "SNAPPY"
    with open(one_file(f"{out}/text", "part-*"), encoding="utf-8") as f:
        dates = [line.split(",")[0] for line in f]
    assert len(dates) == len(rows)
    assert dates == [str(r.order_date or "") for r in rows]


def test_catalogue_files_with_malformed_lines(spark):
    folder, out = tempfile.mkdtemp(prefix="catalogue-"), tempfile.mkdtemp(prefix="report-")
    # Made-up catalogue lines: two good ones, one too short, one with a bad price.
    with open(f"{folder}/a.txt", "w", encoding="utf-8") as f:
        f.write("1|2|Ball|round|9.99|x\n2|2|Bat|long|20.00|x\r\n3|2|Net\n4|2|Cap||free|x\n")
    rows = products.category_price_report_from_files(spark, folder, out).collect()
    assert [(r.productCatID, r.tot_products, r.avg_price) for r in rows] == [(2, 2, 15.0)]
    assert codec(one_file(f"{out}/report", "*.parquet")) == "SNAPPY"
    rejects = spark.read.parquet(f"{out}/rejects").collect()
    assert sorted((r.value[:1], r.reason) for r in rejects) == [("3", "short"), ("4", "bad_price")]


def test_directory_search_defaults_to_the_current_directory(spark, monkeypatch):
    root, out = tempfile.mkdtemp(prefix="logs-"), tempfile.mkdtemp(prefix="found-")
    with open(f"{root}/a.log", "w", encoding="utf-8") as f:
        f.write("payment one\nnothing\npayment two\n")
    monkeypatch.chdir(root)
    found = logs.log_directory_search(spark, "payment", out_dir=out).collect()
    assert sorted((r.file, r.line_no) for r in found) == [("/a.log", 1), ("/a.log", 3)]
    assert [tuple(r) for r in spark.read.parquet(f"{out}/hits_by_file").collect()] == [("/a.log", 2)]
    assert spark.read.parquet(f"{out}/hits_total").first().total_hits == 2
    logs.log_directory_search(spark, "absent", out_dir=out)
    assert spark.read.parquet(f"{out}/hits_total").first().total_hits == 0
