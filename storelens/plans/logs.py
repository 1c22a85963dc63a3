"""Log search jobs over the log lines table (``file, line_no, line``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.logs import Regex
from storelens.operators import logs as ops
from storelens.operators import records
from storelens.plans.inputs import log_lines, shop_orders
from storelens.sinks.writers import sink_parquet
from storelens.sources.text import scan_text_tree
from storelens.workspace import fresh_dir

NEEDLE = "payment"
#: Orders that something went wrong with.
TROUBLED_ORDERS = "(failed|retry|declined)[^:]* order=[0-9]+"


def publish_search(lines: DataFrame, needle: str, out_dir: str) -> DataFrame:
    """Writes the hit and body lines of ``lines`` once (``lines/``), then the hit counts per file
    (``hits_by_file/``) and in total (``hits_total/``) from that written result. Returns the hit
    and body lines."""
    out = out_dir.rstrip("/")
    sink_parquet(ops.log_search(lines, needle), f"{out}/lines")
    found = lines.sparkSession.read.parquet(f"{out}/lines")
    hits = found.filter(F.col("kind") == "hit")
    sink_parquet(hits.groupBy("file").agg(F.count(F.lit(1)).alias("hits")), f"{out}/hits_by_file")
    sink_parquet(hits.agg(F.count(F.lit(1)).alias("total_hits")), f"{out}/hits_total")
    return found


def log_search(
    spark: SparkSession, data_dir: str, needle: str = NEEDLE, out_dir: str | None = None
) -> DataFrame:
    """The log search job over the ``log_lines`` table; see ``publish_search``."""
    return publish_search(log_lines(spark, data_dir), needle, out_dir or fresh_dir(spark, "log_search"))


def log_search_by_pattern(
    spark: SparkSession, data_dir: str, pattern: str = TROUBLED_ORDERS, out_dir: str | None = None
) -> DataFrame:
    """The log search job with a regular expression as needle, to hunt incidents across services;
    see ``publish_search``."""
    out = out_dir or fresh_dir(spark, "log_search_by_pattern")
    return publish_search(log_lines(spark, data_dir), Regex(pattern), out)


def log_directory_search(
    spark: SparkSession, needle: str, root: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """The log search job over every file below ``root``, by default the current directory; see
    ``publish_search``. ``file`` is the path below ``root``."""
    lines = scan_text_tree(spark, root or f"file://{os.getcwd()}")
    return publish_search(lines, needle, out_dir or fresh_dir(spark, "log_directory_search"))


def log_grep(spark: SparkSession, data_dir: str, needle: str = NEEDLE) -> DataFrame:
    """Lines containing the needle."""
    return ops.log_grep(log_lines(spark, data_dir), needle)


def log_highlight(spark: SparkSession, data_dir: str, needle: str = NEEDLE) -> DataFrame:
    """Needle lines with their occurrences marked."""
    return ops.log_highlight(log_lines(spark, data_dir), needle)


def log_exception_candidates(spark: SparkSession, data_dir: str, needle: str = NEEDLE):
    """Needle lines that look like exception reports."""
    return ops.log_exception_candidates(log_lines(spark, data_dir), needle)


def log_exception_blocks(spark: SparkSession, data_dir: str, needle: str = NEEDLE):
    """The exception blocks of every file."""
    return ops.log_exception_blocks(log_lines(spark, data_dir), needle)


def log_hits_by_file(spark: SparkSession, data_dir: str, needle: str = NEEDLE):
    """Search hits per file."""
    return ops.log_hits_by_file(log_lines(spark, data_dir), needle)


def log_hits_total(spark: SparkSession, data_dir: str, needle: str = NEEDLE):
    """Search hits over the whole tree."""
    return ops.log_hits_total(log_lines(spark, data_dir), needle)


def log_hits_by_directory(spark: SparkSession, data_dir: str, needle: str = NEEDLE):
    """Search hits per directory."""
    return ops.log_hits_by_directory(log_lines(spark, data_dir), needle)


def log_file_summary(spark: SparkSession, data_dir: str, needle: str = NEEDLE):
    """One summary row per log file."""
    return ops.log_file_summary(log_lines(spark, data_dir), needle)


def exception_types_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exception types reported on error lines, per file."""
    return ops.exception_types_by_file(log_lines(spark, data_dir))


def log_errors_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error records per hour."""
    return ops.log_errors_per_hour(log_lines(spark, data_dir))


def log_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records written out of time order."""
    return ops.log_late_lines(log_lines(spark, data_dir))


def log_error_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error records of all services by message and stack frame, for incident triage."""
    return ops.log_error_groups(log_lines(spark, data_dir))


def log_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The log as a table of records, each with its parsed fields and its stack trace, as the base
    for further analysis. Written below ``out_dir`` as ``records/``, divided by day and replacing
    earlier output; returns the written records."""
    out = (out_dir or fresh_dir(spark, "log_records")).rstrip("/")
    # Few files per day, and several tasks for a busy one.
    found = records.log_records(log_lines(spark, data_dir))
    daily = found.withColumn("day", F.substring("ts", 1, 10)).hint("rebalance", "day")
    daily.write.mode("overwrite").partitionBy("day").parquet(f"{out}/records")
    return spark.read.schema(daily.schema).parquet(f"{out}/records").select(*records.RECORD_COLUMNS)


def order_log_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and when the services mentioned each order, and whether anything failed, for customer
    support."""
    return records.order_log_trail(log_lines(spark, data_dir), shop_orders(spark, data_dir))


def error_rate_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each service's error rate changed lastingly, as after a bad release."""
    return records.error_rate_shifts(log_lines(spark, data_dir))


# --- DuckDB reference SQL ------------------------------------------------------------------
# The blocks follow the search literally: each file's first candidate opens a block, and the
# next opener is the first candidate after the current block's end (a recursive walk).

_NEEDLE_SQL = "contains(line, 'payment')"
_CANDIDATE_SQL = f"{_NEEDLE_SQL} AND regexp_matches(line, '(?is)error.*exception')"

LOG_BLOCKS_CTE_SQL = f"""
candidates AS (
    SELECT file, line_no FROM log_lines WHERE {_CANDIDATE_SQL}
),
rule_lines AS (
    SELECT file, line_no, ROW_NUMBER() OVER (PARTITION BY file ORDER BY line_no) AS ord
    FROM log_lines WHERE contains(line, repeat('*', 29))
),
last_lines AS (SELECT file, MAX(line_no) AS last_line FROM log_lines GROUP BY file),
cand_rank AS (
    SELECT c.file, c.line_no AS start_line,
           (SELECT COUNT(*) FROM rule_lines r WHERE r.file = c.file AND r.line_no <= c.line_no)
               AS k
    FROM candidates c
),
spans AS (
    SELECT c.file, c.start_line,
           LEAST(c.start_line + 200, l.last_line,
                 COALESCE(r.line_no, c.start_line + 200)) AS end_line
    FROM cand_rank c
    JOIN last_lines l ON l.file = c.file
    LEFT JOIN rule_lines r ON r.file = c.file AND r.ord = c.k + 4
),
linked AS (
    SELECT s.*, (SELECT MIN(n.start_line) FROM spans n
                 WHERE n.file = s.file AND n.start_line > s.end_line) AS next_start
    FROM spans s
),
blocks AS (
    WITH RECURSIVE chain AS (
        SELECT * FROM linked s
        WHERE s.start_line = (SELECT MIN(start_line) FROM spans f WHERE f.file = s.file)
        UNION ALL
        SELECT n.* FROM chain c JOIN linked n ON n.file = c.file AND n.start_line = c.next_start
    )
    SELECT file, start_line, end_line FROM chain
),
bodies AS (
    SELECT l.file, l.line_no FROM log_lines l JOIN blocks b
      ON l.file = b.file AND l.line_no > b.start_line AND l.line_no <= b.end_line
),
search AS (
    SELECT l.file, l.line_no,
           CASE WHEN b.line_no IS NOT NULL THEN 'body' ELSE 'hit' END AS kind, l.line
    FROM log_lines l LEFT JOIN bodies b ON b.file = l.file AND b.line_no = l.line_no
    WHERE b.line_no IS NOT NULL OR {_NEEDLE_SQL}
)"""

LOG_SEARCH_SQL = f"WITH {LOG_BLOCKS_CTE_SQL} SELECT * FROM search"

LOG_SEARCH_BY_PATTERN_SQL = LOG_SEARCH_SQL.replace(
    _NEEDLE_SQL, f"regexp_matches(line, '{TROUBLED_ORDERS}')"
)

LOG_EXCEPTION_BLOCKS_SQL = f"""
WITH {LOG_BLOCKS_CTE_SQL}
SELECT b.file, b.start_line, b.end_line, b.end_line - b.start_line AS body_lines,
       (SELECT COUNT(*) FROM rule_lines r
        WHERE r.file = b.file AND r.line_no > b.start_line AND r.line_no <= b.end_line)
           AS rule_lines
FROM blocks b
"""

LOG_HITS_BY_FILE_SQL = f"""
WITH {LOG_BLOCKS_CTE_SQL}
SELECT file, COUNT(*) AS hits FROM search WHERE kind = 'hit' GROUP BY 1
"""

LOG_HITS_TOTAL_SQL = f"""
WITH {LOG_BLOCKS_CTE_SQL}
SELECT COUNT(*) AS total_hits FROM search WHERE kind = 'hit'
"""

LOG_HITS_BY_DIRECTORY_SQL = f"""
WITH {LOG_BLOCKS_CTE_SQL},
per_file AS (SELECT file, COUNT(*) AS hits FROM search WHERE kind = 'hit' GROUP BY 1),
dirs AS (
    SELECT hits, unnest(list_filter(
        list_transform(range(1, len(string_split(file, '/'))),
                       lambda i: array_to_string(string_split(file, '/')[1:i], '/')),
        lambda d: d <> '')) AS directory
    FROM per_file
)
SELECT directory, CAST(SUM(hits) AS BIGINT) AS hits, COUNT(*) AS files FROM dirs GROUP BY 1
"""

LOG_FILE_SUMMARY_SQL = f"""
WITH {LOG_BLOCKS_CTE_SQL},
base AS (
    SELECT file, COUNT(*) AS lines, COUNT(*) FILTER (WHERE {_NEEDLE_SQL}) AS needle_lines,
           MAX(line_no) AS max_line_no
    FROM log_lines GROUP BY 1
),
h AS (SELECT file, COUNT(*) AS hits FROM search WHERE kind = 'hit' GROUP BY 1),
b AS (SELECT file, COUNT(*) AS blocks, SUM(end_line - start_line) AS body_lines
      FROM blocks GROUP BY 1)
SELECT base.file, lines, needle_lines, COALESCE(hits, 0) AS hits, COALESCE(blocks, 0) AS blocks,
       CAST(COALESCE(body_lines, 0) AS BIGINT) AS body_lines, max_line_no
FROM base LEFT JOIN h USING (file) LEFT JOIN b USING (file)
"""

LOG_GREP_SQL = f"SELECT file, line_no, line FROM log_lines WHERE {_NEEDLE_SQL}"

LOG_HIGHLIGHT_SQL = f"""
SELECT file, line_no, line,
       replace(regexp_replace(line, '\\s+$', ''), 'payment', '[payment]') AS highlighted
FROM log_lines WHERE {_NEEDLE_SQL}
"""

LOG_EXCEPTION_CANDIDATES_SQL = f"SELECT file, line_no, line FROM log_lines WHERE {_CANDIDATE_SQL}"

EXCEPTION_TYPES_BY_FILE_SQL = """
SELECT file,
       list_filter(regexp_extract_all(line, '[A-Za-z0-9._$]+'),
                   lambda t: suffix(t, 'Exception'))[1] AS exception_type,
       COUNT(*) AS lines
FROM log_lines WHERE regexp_matches(line, '(?is)error.*exception')
GROUP BY 1, 2
"""

_RECORD = "^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}):[0-9]{2}:[0-9]{2},[0-9]{3} "

LOG_ERRORS_PER_HOUR_SQL = f"""
SELECT substr(line, 1, 13) AS hour, COUNT(*) AS error_lines, COUNT(DISTINCT file) AS files
FROM log_lines
WHERE upper(regexp_extract(line, '{_RECORD}(\\S+)', 2)) = 'ERROR'
GROUP BY 1
"""

LOG_LATE_LINES_SQL = f"""
WITH records AS (
    SELECT file, line_no, substr(line, 1, 23) AS ts FROM log_lines
    WHERE regexp_matches(line, '{_RECORD}')
), prior AS (
    SELECT *, MAX(ts) OVER (PARTITION BY file ORDER BY line_no
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM records
)
SELECT file, line_no, ts, prior_max,
       epoch_ms(CAST(replace(prior_max, ',', '.') AS TIMESTAMP))
         - epoch_ms(CAST(replace(ts, ',', '.') AS TIMESTAMP)) AS lag_ms
FROM prior WHERE ts < prior_max
"""

_MASKED = "regexp_replace(trim({c}, ' ' || chr(9) || chr(13)), '[0-9]+', '#', 'g')"

LOG_ERROR_GROUPS_SQL = f"""
WITH rows AS (
    SELECT file, line_no, line, regexp_extract(line, '{_RECORD}(\\S+)', 2) AS level,
           regexp_extract(line, '{_RECORD}(\\S+)((?s:.*))', 3) AS said
    FROM log_lines
),
kept AS (
    SELECT *, LEAD(line) OVER w AS next_line, LEAD(level) OVER w AS next_level
    FROM rows WHERE level <> '' OR starts_with(line, chr(9) || 'at ')
    WINDOW w AS (PARTITION BY file ORDER BY line_no)
),
errors AS (
    SELECT file, substr(line, 1, 23) AS ts,
           CASE WHEN contains(said, ' - ') THEN substr(said, instr(said, ' - ') + 3) ELSE said END AS said,
           CASE WHEN next_level = '' THEN next_line END AS next_line
    FROM kept WHERE upper(level) = 'ERROR'
)
SELECT {_MASKED.format(c="said")} AS message, {_MASKED.format(c="next_line")} AS frame,
       COUNT(*) AS records, COUNT(DISTINCT file) AS files, MIN(ts) AS first_ts, MAX(ts) AS last_ts
FROM errors GROUP BY 1, 2
"""

LOG_RECORDS_SQL = f"""
WITH numbered AS (
    SELECT file, line_no, regexp_replace(line, '\\r$', '') AS line,
           regexp_matches(line, '{_RECORD}\\S') AS is_start,
           COUNT(*) FILTER (is_start) OVER (PARTITION BY file ORDER BY line_no) AS record
    FROM log_lines
),
records AS (
    SELECT file, MIN(line_no) AS line_no, MAX(line) FILTER (is_start) AS head,
           string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_start) AS detail, COUNT(*) AS lines
    FROM numbered GROUP BY file, record
),
parsed AS (
    SELECT *, trim(regexp_extract(head, '{_RECORD}(\\S+)((?s:.*))', 3)) AS said,
           regexp_extract(said, '(?s)^\\[([^\\]]*)\\] (\\S+) - (.*)$', ['thread', 'logger', 'message']) AS f,
           regexp_matches(said, '(?s)^\\[[^\\]]*\\] \\S+ - ') AS usual
    FROM records
)
SELECT file, line_no, substr(head, 1, 23) AS ts, upper(regexp_extract(head, '{_RECORD}(\\S+)', 2)) AS level,
       CASE WHEN usual THEN f.thread END AS thread, CASE WHEN usual THEN f.logger END AS logger,
       CASE WHEN usual THEN f.message ELSE said END AS message, detail, lines
FROM parsed
"""

ORDER_LOG_TRAIL_SQL = f"""
WITH mentions AS (
    SELECT DISTINCT file, line_no, substr(line, 1, 23) AS ts,
           upper(regexp_extract(line, '{_RECORD}(\\S+)', 2)) AS level,
           TRY_CAST(unnest(regexp_extract_all(line, 'order=([0-9]+)', 1)) AS BIGINT) AS order_id
    FROM log_lines WHERE regexp_matches(line, '{_RECORD}\\S')
)
SELECT m.order_id, COUNT(*) AS records, COUNT(*) FILTER (level = 'ERROR') AS errors,
       list_sort(list(DISTINCT regexp_extract(file, '([^/]*)/[^/]*$', 1))) AS services,
       MIN(ts) AS first_ts, MAX(ts) AS last_ts, ANY_VALUE(o.order_status) AS order_status
FROM mentions m LEFT JOIN shop_orders o USING (order_id)
WHERE m.order_id IS NOT NULL GROUP BY m.order_id
"""
