SELECT iata, icao, name, latitude, longitude,
       CASE WHEN coalesce(trim(latitude, ' '), '') IN ('', 'N/A')
              OR coalesce(trim(longitude, ' '), '') IN ('', 'N/A') THEN 'missing'
            WHEN north IS NULL OR east IS NULL THEN 'not_numeric'
            ELSE 'out_of_range' END AS fault,
       (SELECT count(*) FROM clean WHERE iata IN (origin_airport_iata, destination_airport_iata))
           AS flight_rows
FROM resolved_airports
WHERE (abs(north) <= 90 AND abs(east) <= 180) IS NOT TRUE
