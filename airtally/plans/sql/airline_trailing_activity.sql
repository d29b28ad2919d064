WITH grid AS (
    SELECT airline_icao, unnest((SELECT list(DISTINCT pulled_at) FROM feed)) AS pulled_at
    FROM (SELECT DISTINCT airline_icao FROM clean)
), series AS (
    SELECT airline_icao, pulled_at, coalesce(active_flights, 0) AS active_flights
    FROM grid LEFT JOIN ${airline_counts} USING (airline_icao, pulled_at)
)
SELECT *, avg(active_flights) OVER w AS avg_24h, max(active_flights) OVER w AS peak_24h
FROM series
WINDOW w AS (PARTITION BY airline_icao ORDER BY epoch_us(pulled_at)
             RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
