WITH loads AS (
    SELECT flight_id, pulled_at, landed_at > pulled_at + INTERVAL 30 MINUTE AS late,
           row(reported_at, airline_icao, origin_airport_iata, destination_airport_iata,
               aircraft_code, icao_24bit, registration, callsign, latitude, longitude,
               altitude, heading, ground_speed, vertical_speed, on_ground) AS content
    FROM feed
    QUALIFY row_number() OVER (PARTITION BY flight_id, pulled_at, late ORDER BY landed_at DESC) = 1
)
SELECT pulled_at, count(a.late) AS rows_before,
       count(*) FILTER (a.late IS NULL) AS inserted,
       count(a.late) FILTER (b.late AND a.content IS DISTINCT FROM b.content) AS updated,
       count(a.late) FILTER (b.late AND a.content IS NOT DISTINCT FROM b.content) AS unchanged,
       count(*) AS rows_after
FROM (SELECT * FROM loads WHERE NOT late) a
FULL JOIN (SELECT * FROM loads WHERE late) b USING (flight_id, pulled_at)
GROUP BY ALL
