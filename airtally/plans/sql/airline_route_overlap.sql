WITH served AS (
    SELECT DISTINCT airline_icao,
           list_sort([origin_airport_iata, destination_airport_iata]) AS route
    FROM clean
    WHERE origin_airport_iata <> destination_airport_iata
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY airline_icao) AS routes FROM served
)
SELECT a.airline_icao AS airline_a, b.airline_icao AS airline_b,
       a.routes AS routes_a, b.routes AS routes_b, count(*) AS shared_routes,
       count(*) / (a.routes + b.routes - count(*)) AS overlap
FROM sized a JOIN sized b ON a.route = b.route AND a.airline_icao < b.airline_icao
GROUP BY 1, 2, 3, 4
