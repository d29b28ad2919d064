SELECT *
FROM (
    SELECT origin_airport_iata, destination_airport_iata, count(*) AS row_count
    FROM clean GROUP BY ALL)
NATURAL JOIN (
    SELECT origin_airport_iata, destination_airport_iata,
           min(distance) AS least_km, max(distance) AS greatest_km
    FROM routed GROUP BY ALL)
