SELECT CASE WHEN iata IS NOT NULL THEN 'airport' WHEN country IS NOT NULL THEN 'country'
            WHEN continent IS NOT NULL THEN 'continent' ELSE 'total' END AS level,
       continent, country, iata, count(*) AS row_count, count(DISTINCT flight_id) AS flights,
       count(DISTINCT airline_icao) AS airlines
FROM clean JOIN usable_airports ON iata = origin_airport_iata
GROUP BY ROLLUP (continent, country, iata)
HAVING count(*) > 0
