-- DuckDB reference for the late_arrivals_report job, over views named like the tables.
WITH first AS (SELECT * FROM feature_rows QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at) = 1)
SELECT dataset_id, CAST(event_time AS DATE) AS day, count(*) AS n_samples,
       count(*) FILTER (WHERE loaded_at > event_time + INTERVAL 24 HOUR) AS n_late,
       count(*) FILTER (WHERE loaded_at < event_time) AS n_early
FROM first WHERE event_time IS NOT NULL GROUP BY ALL
