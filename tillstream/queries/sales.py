"""Business reports from Silver."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import sales
from tillstream.queries.inputs import SILVER_EVENTS, DataDir


def daily_revenue_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return orders, units and revenue per date, store and channel, with subtotals."""
    return sales.revenue_with_subtotals(SILVER_EVENTS.read(spark, data_dir))


DAILY_REVENUE_REPORT_SQL = """
SELECT CASE grouping(event_date, store_id, channel) WHEN 0 THEN 'channel' WHEN 1 THEN 'store' WHEN 3 THEN 'day'
            ELSE 'total' END AS level,
       event_date, store_id, channel, count(*) AS events_count, sum(qty)::BIGINT AS units,
       sum(if(isfinite(price), qty * price, 0)) AS revenue, count(*) FILTER (NOT isfinite(price)) AS unpriced_events
FROM silver_events GROUP BY ROLLUP (event_date, store_id, channel) HAVING count(*) > 0"""


def top_skus_per_store(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the top five SKUs by units sold per store and week."""
    return sales.weekly_best_sellers(SILVER_EVENTS.read(spark, data_dir))


TOP_SKUS_PER_STORE_SQL = """
SELECT week_start, store_id,
       (row_number() OVER (PARTITION BY week_start, store_id ORDER BY units DESC, sku))::INT AS place,
       sku, units, events_count
FROM (SELECT date_trunc('week', event_date)::DATE AS week_start, store_id, sku, sum(qty)::BIGINT AS units,
             count(*) AS events_count
      FROM silver_events GROUP BY ALL)
QUALIFY place <= 5"""
