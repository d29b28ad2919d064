SELECT DISTINCT flight_id, reported_at, latitude, longitude, altitude
FROM feed
WHERE reported_at IS NOT NULL
