WITH windowed AS (
    SELECT *, date_trunc('hour', pulled_at) - to_hours(unnest([0, 1, 2])) AS window_start
    FROM routed
    WHERE distance IS NOT NULL
)
SELECT window_start, continent, count(*) AS row_count, avg(distance) AS avg_distance
FROM windowed
GROUP BY ALL
