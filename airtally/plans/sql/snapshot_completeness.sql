WITH sized AS (
    SELECT pulled_at, date_trunc('hour', pulled_at) AS hour_start, count(*) AS delivered,
           count(*) FILTER (landed_at > pulled_at + INTERVAL 30 MINUTE) AS late,
           count(DISTINCT flight_id) AS size
    FROM feed
    GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM sized
)
SELECT hour_start, count(pulled_at) AS snapshots, coalesce(sum(delivered), 0)::BIGINT AS row_count,
       coalesce(sum(late), 0)::BIGINT AS late_rows, min(size) AS smallest_snapshot,
       CASE WHEN count(pulled_at) = 0 THEN 'missing'
            WHEN min(size) < (SELECT median(size) / 2 FROM sized) THEN 'thin'
            ELSE 'ok' END AS status
FROM calendar LEFT JOIN sized USING (hour_start)
GROUP BY hour_start
