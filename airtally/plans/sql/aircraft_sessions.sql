WITH marked AS (
    SELECT icao_24bit, pulled_at, flight_id,
           CASE WHEN pulled_at <= lag(pulled_at) OVER w + INTERVAL 90 MINUTE THEN NULL
                ELSE pulled_at END AS opens
    FROM feed
    WHERE regexp_full_match(icao_24bit, '[0-9A-F]{6}')
    WINDOW w AS (PARTITION BY icao_24bit ORDER BY pulled_at)
), assigned AS (
    SELECT *, max(opens) OVER (PARTITION BY icao_24bit ORDER BY pulled_at) AS session_start
    FROM marked
)
SELECT icao_24bit, session_start, max(pulled_at) AS session_end,
       count(DISTINCT pulled_at) AS snapshots, count(DISTINCT flight_id) AS flights
FROM assigned
GROUP BY ALL
