SELECT situationdate, airline_icao, origin_airport_iata, destination_airport_iata, aircraft_code,
       CASE WHEN pulled_at::DATE < first_retained THEN 'summary' ELSE 'detail' END AS tier,
       count(*) AS row_count, min(pulled_at) AS first_seen, max(pulled_at) AS last_seen
FROM (SELECT *, max(pulled_at::DATE) OVER () - 1 AS first_retained FROM stamped)
GROUP BY ALL
