-- Definitions that every statement in this folder may use. All timestamps are plain UTC.
WITH feed AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(pulled_at)) AS pulled_at,
        make_timestamp(epoch_us(landed_at)) AS landed_at,
        make_timestamp(epoch_us(reported_at)) AS reported_at)
    FROM flights
), airport_lists AS (
    SELECT * REPLACE (make_timestamp(epoch_us(pulled_at)) AS pulled_at) FROM airport_pulls
), airline_lists AS (
    SELECT * REPLACE (make_timestamp(epoch_us(pulled_at)) AS pulled_at) FROM airline_pulls
), stamped AS (
    SELECT *, pulled_at AS current_datetime,
           strftime(pulled_at, '%Y-%m-%d') AS situationdate, strftime(pulled_at, '%H') AS heure
    FROM feed
), clean AS (
    SELECT * FROM stamped
    WHERE origin_airport_iata <> 'N/A' AND destination_airport_iata <> 'N/A'
      AND airline_icao <> 'N/A'
), sightings AS (
    SELECT *, latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AS has_position,
           CASE WHEN has_position THEN radians(latitude) END AS lat,
           CASE WHEN has_position THEN radians(longitude) END AS lon
    FROM stamped
    QUALIFY row_number() OVER (PARTITION BY flight_id, pulled_at ORDER BY landed_at DESC) = 1
), whole_flights AS (
    SELECT flight_id, icao_24bit, origin_airport_iata, destination_airport_iata,
           min(pulled_at) OVER (PARTITION BY flight_id) AS first_seen, pulled_at AS last_seen
    FROM clean
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY pulled_at DESC, landed_at DESC) = 1
), resolved_airports AS (
    SELECT a.*, o.code AS override_code, s.code AS standard_code, c.continent,
           CASE WHEN regexp_full_match(trim(a.latitude), '[-+.0-9eE]+')
                 AND isfinite(try_cast(a.latitude AS DOUBLE))
                THEN try_cast(a.latitude AS DOUBLE) END AS north,
           CASE WHEN regexp_full_match(trim(a.longitude), '[-+.0-9eE]+')
                 AND isfinite(try_cast(a.longitude AS DOUBLE))
                THEN try_cast(a.longitude AS DOUBLE) END AS east,
           radians(north) AS lat, radians(east) AS lon
    FROM airports a
    LEFT JOIN country_overrides o ON o.country = a.country
    LEFT JOIN country_codes s ON s.country = a.country
    LEFT JOIN code_continents c ON c.code = coalesce(o.code, s.code)
), usable_airports AS (
    SELECT * FROM resolved_airports WHERE icao <> 'N/A' AND continent IS NOT NULL
), routed AS (
    SELECT f.*, o.name AS name_airport, o.country, o.continent, o.lat, o.lon,
           d.name AS dest_airport_name, d.country AS dest_country, d.continent AS dest_continent,
           d.lat AS dest_lat, d.lon AS dest_lon,
           sin((d.lat - o.lat) / 2) ^ 2
               + cos(o.lat) * cos(d.lat) * sin((d.lon - o.lon) / 2) ^ 2 AS haversine,
           CASE WHEN haversine IS NOT NULL
                THEN 2 * 6373 * asin(sqrt(least(greatest(haversine, 0), 1))) END AS distance
    FROM clean f
    LEFT JOIN usable_airports o ON o.iata = f.origin_airport_iata
    LEFT JOIN usable_airports d ON d.iata = f.destination_airport_iata
), operated AS (
    SELECT r.*, a.name AS airline_name FROM routed r LEFT JOIN airlines a ON a.icao = r.airline_icao
)
