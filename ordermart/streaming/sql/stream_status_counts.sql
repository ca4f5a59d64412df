SELECT
    date_trunc('hour', changed_at) AS hour_start,
    status,
    count(*) FILTER (published_at <= changed_at + INTERVAL 24 HOUR) AS on_time_updates,
    count(*) FILTER (published_at > changed_at + INTERVAL 24 HOUR) AS late_updates
FROM distinct_updates
GROUP BY ALL
