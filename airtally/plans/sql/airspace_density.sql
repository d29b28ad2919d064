WITH placed AS (
    SELECT *, floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon,
           count(*) OVER (PARTITION BY pulled_at, floor(latitude), floor(longitude)) AS together
    FROM sightings
    WHERE on_ground = 0 AND has_position
)
SELECT situationdate, cell_lat, cell_lon, count(*) AS sightings,
       count(DISTINCT flight_id) AS flights, max(together) AS peak, avg(altitude) AS avg_altitude
FROM placed
GROUP BY ALL
