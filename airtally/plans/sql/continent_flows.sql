SELECT continent, dest_continent, count(*) AS row_count, count(DISTINCT flight_id) AS flights,
       count(DISTINCT airline_icao) AS airlines, avg(distance) AS avg_distance,
       count(*) / sum(count(*)) OVER (PARTITION BY continent) AS share
FROM routed
WHERE continent IS NOT NULL AND dest_continent IS NOT NULL
GROUP BY continent, dest_continent
