SELECT situationdate, column_name, count(*) AS row_count, count(*) - count(value) AS null_rows,
       count(*) FILTER (value = 'N/A') AS sentinel_rows, count(*) FILTER (value = '') AS empty_rows,
       count(DISTINCT value) AS distinct_values, max(length(value))::INT AS max_length
FROM stamped UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    airline_icao, origin_airport_iata, destination_airport_iata, aircraft_code,
    icao_24bit, registration, callsign))
GROUP BY ALL
