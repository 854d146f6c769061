-- The 20 minutes with the worst tail delay, with their volume and their number of slow events.
WITH worst AS (
    SELECT * FROM latency_percentiles_per_minute ORDER BY p99_delay_sec DESC, window_start LIMIT 20
)
SELECT window_start, p50_delay_sec, p99_delay_sec,
       sum(events_count) AS events_count,
       sum(if(delay_bucket = 'gte_120s', events_count, 0)) AS slow_events
FROM worst JOIN delay_buckets_per_minute USING (window_date, window_start)
GROUP BY window_start, p50_delay_sec, p99_delay_sec
ORDER BY p99_delay_sec DESC, window_start
