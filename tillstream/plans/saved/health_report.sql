-- The 60 newest rows of the health table, and how stale each was when it was computed.
WITH newest AS (
    SELECT * FROM metrics_per_minute ORDER BY window_start DESC, computed_at DESC LIMIT 60
)
SELECT window_start, window_end, events_valid_count,
       round(avg_processing_delay_sec, 2) AS avg_processing_delay_sec, p95_processing_delay_sec,
       latest_event_ts_seen, computed_at,
       unix_seconds(computed_at) - unix_seconds(latest_event_ts_seen) AS freshness_gap_sec
FROM newest
ORDER BY window_start DESC, computed_at DESC
