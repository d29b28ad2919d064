WITH fixes AS (
    SELECT flight_id, pulled_at, lat, lon,
           coalesce(lag(lat) OVER w, lat) AS lat_before,
           coalesce(lag(lon) OVER w, lon) AS lon_before,
           first(lat) OVER w AS first_lat, first(lon) OVER w AS first_lon
    FROM sightings
    WHERE has_position
    WINDOW w AS (PARTITION BY flight_id ORDER BY pulled_at)
), hops AS (
    SELECT flight_id, pulled_at,
           2 * 6373 * asin(sqrt(least(1, sin((lat - lat_before) / 2) ^ 2
               + cos(lat) * cos(lat_before) * sin((lon - lon_before) / 2) ^ 2))) AS hop_km,
           2 * 6373 * asin(sqrt(least(1, sin((lat - first_lat) / 2) ^ 2
               + cos(lat) * cos(first_lat) * sin((lon - first_lon) / 2) ^ 2))) AS from_first_km
    FROM fixes
)
SELECT flight_id, count(*) AS sightings, min(pulled_at) AS first_seen, max(pulled_at) AS last_seen,
       count(hop_km) AS positions, coalesce(sum(hop_km), 0) AS flown_km,
       coalesce(arg_max(from_first_km, pulled_at), 0) AS direct_km, max(altitude) AS max_altitude
FROM sightings LEFT JOIN hops USING (flight_id, pulled_at)
GROUP BY flight_id
