WITH judged AS (
    SELECT *, coalesce(origin_airport_iata, 'N/A') = 'N/A' AS no_origin,
           coalesce(destination_airport_iata, 'N/A') = 'N/A' AS no_destination,
           coalesce(airline_icao, 'N/A') = 'N/A' AS no_airline,
           no_origin OR no_destination OR no_airline AS rejected
    FROM feed
)
SELECT pulled_at, count(*) AS total_rows, count(*) FILTER (NOT rejected) AS kept_rows,
       count(*) FILTER (rejected) AS rejected_rows, count(*) FILTER (no_origin) AS bad_origin,
       count(*) FILTER (no_destination) AS bad_destination,
       count(*) FILTER (no_airline) AS bad_airline,
       count(*) FILTER (
           NOT rejected AND '' IN (origin_airport_iata, destination_airport_iata, airline_icao)
       ) AS kept_with_empty_code
FROM judged
GROUP BY ALL
