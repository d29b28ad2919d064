SELECT pulled_at, manufacturer, count(*) AS active_flights_count
FROM clean JOIN aircraft_types USING (aircraft_code)
WHERE manufacturer IS NOT NULL
GROUP BY pulled_at, manufacturer
QUALIFY row_number() OVER (PARTITION BY pulled_at ORDER BY count(*) DESC, manufacturer) = 1
