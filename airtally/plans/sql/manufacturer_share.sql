SELECT continent, manufacturer, count(DISTINCT flight_id) AS flights,
       count(DISTINCT aircraft_code) AS models,
       flights / sum(flights) OVER (PARTITION BY continent) AS share
FROM clean
JOIN usable_airports ON iata = origin_airport_iata
LEFT JOIN aircraft_types USING (aircraft_code)
GROUP BY continent, manufacturer
