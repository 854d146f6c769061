"""DuckDB SQL fragments shared across queries."""

CONTENT = "event_ts, store_id, sku, qty, price, channel"

# Detect NaN by casting to a string: DuckDB optimizes `isnan` away if a Parquet file's min/max statistics are not NaN.
IS_VALID = """coalesce(
    event_id IS NOT NULL AND event_ts IS NOT NULL AND store_id IS NOT NULL AND sku IS NOT NULL
    AND qty > 0 AND price > 0 AND price::VARCHAR NOT LIKE '%nan' AND channel IN ('web', 'mobile', 'store'), false)"""

VALID_BRONZE = f"(SELECT * FROM bronze_events WHERE {IS_VALID})"

FIRST_DELIVERIES = f"""(
    SELECT * FROM {VALID_BRONZE}
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _ingest_ts, {CONTENT}, _source_file) = 1)"""

CURRENT_METRICS = """(
    SELECT * FROM minute_metrics
    QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY computed_at DESC) = 1)"""

# Maximum event time among the rows ingested strictly before the current row.
HIGH_WATER_MARK = "max(event_ts) OVER (ORDER BY epoch_us(_ingest_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

_PRICE_DIGITS = "trim(replace(split_part(price::VARCHAR, 'e', 1), '.', ''), '0')"

CONTENT_KEY = f"""sha256(concat_ws('||', store_id, sku, channel, (event_ts AT TIME ZONE 'UTC')::VARCHAR,
    CASE WHEN isinf(price) THEN 'Infinity'
         WHEN price >= 0.001 AND price < 1e7 THEN price::VARCHAR
         ELSE {_PRICE_DIGITS}[1] || '.' || coalesce(nullif({_PRICE_DIGITS}[2:], ''), '0')
              || 'E' || split_part(printf('%.14e', price), 'e', 2)::INT END, qty))"""


def minute(ts_expr: str) -> str:
    return f"date_trunc('minute', {ts_expr})"


def utc_date(ts_expr: str) -> str:
    return f"({ts_expr} AT TIME ZONE 'UTC')::DATE"


def seconds_between(start: str, end: str) -> str:
    return f"((epoch_ms(date_trunc('second', {end})) - epoch_ms(date_trunc('second', {start}))) // 1000)"


def seconds_elapsed(start: str, end: str) -> str:
    return f"CASE WHEN {end} < {start} THEN 0 ELSE (epoch_us({end}) - epoch_us({start})) // 1000000 END"


def percentile(percent: int, value: str = "processing_delay_sec") -> str:
    return f"list_sort(list({value}))[(count(*) * {percent} + 99) // 100]"


def count_if(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def rounded(expr: str) -> str:
    """Return SQL that rounds a number's shortest decimal representation to 2 places, half away from zero."""
    return f"if(abs({expr}) < 1e15, round(({expr})::VARCHAR::DECIMAL(38, 22), 2)::VARCHAR::DOUBLE, {expr})"


def freshness_status(seconds: str) -> str:
    return _health_status_sql(seconds, 10, 30)


def latency_status(seconds: str) -> str:
    return _health_status_sql(seconds, 300, 900)


def with_minute_window(table: str, ts_col: str = "event_ts") -> str:
    """Return a subquery that adds one-minute tumbling window bounds to each row."""
    window_start = minute(ts_col)
    return f"(SELECT *, {window_start} AS window_start, {window_start} + INTERVAL 1 MINUTE AS window_end FROM {table})"


def closed_minutes_sql(table: str, ts_col: str = "event_ts") -> str:
    """Like `with_minute_window`, but keep only windows ending at least 2 minutes before the latest timestamp."""
    watermark = f"max({ts_col}) OVER () - INTERVAL 2 MINUTE"
    return f"(SELECT * FROM {with_minute_window(table, ts_col)} QUALIFY window_end <= {watermark})"


def minute_gaps_sql(table: str, ts_col: str) -> str:
    return f"""
SELECT minute + INTERVAL 1 MINUTE AS gap_start, lead(minute) OVER (ORDER BY minute) AS gap_end,
       (epoch_ms(gap_end) - epoch_ms(gap_start)) // 60000 AS missing_minutes
FROM (SELECT DISTINCT {minute(ts_col)} AS minute FROM {table}) QUALIFY gap_end > gap_start"""


def _health_status_sql(
    seconds: str, warning_threshold: int, critical_threshold: int
) -> str:
    return f"""CASE WHEN {seconds} IS NULL THEN 'unknown' WHEN {seconds} < {warning_threshold} THEN 'healthy'
                    WHEN {seconds} < {critical_threshold} THEN 'warning' ELSE 'critical' END"""


PROCESSING_DELAY_SQL = seconds_between("event_ts", "_ingest_ts")

DERIVED_COLUMNS = f"""
    {utc_date("event_ts")} AS event_date, {utc_date("_ingest_ts")} AS ingest_date,
    hour(event_ts AT TIME ZONE 'UTC')::INT AS event_hour, {PROCESSING_DELAY_SQL} AS processing_delay_sec,
    CASE WHEN {PROCESSING_DELAY_SQL} < 5 THEN 'lt_5s' WHEN {PROCESSING_DELAY_SQL} < 30 THEN '5_30s'
         WHEN {PROCESSING_DELAY_SQL} < 120 THEN '30_120s' ELSE 'gte_120s' END AS delay_bucket"""

HEALTH_METRICS = f"""
    count(*) AS events_valid_count, avg(processing_delay_sec) AS avg_processing_delay_sec,
    {percentile(95)} AS p95_processing_delay_sec, max(event_ts) AS latest_event_ts_seen"""
