WITH RECURSIVE edges AS (
    SELECT origin_airport_iata AS source, destination_airport_iata AS target, min(distance) AS km
    FROM routed
    WHERE source <> target AND distance IS NOT NULL
    GROUP BY ALL
), busiest AS (
    SELECT source FROM edges GROUP BY source ORDER BY count(*) DESC, source LIMIT 1
), reached (iata, path_km) USING KEY (iata) AS (
    SELECT source, 0::DOUBLE FROM busiest
    UNION ALL
    SELECT e.target, min(r.path_km + e.km)
    FROM reached r
    JOIN edges e ON e.source = r.iata
    LEFT JOIN recurring.reached k ON k.iata = e.target
    WHERE k.iata IS NULL OR r.path_km + e.km < k.path_km
    GROUP BY e.target
)
SELECT iata, (SELECT source FROM busiest) AS hub, path_km
FROM (SELECT DISTINCT unnest([source, target]) AS iata FROM edges) LEFT JOIN reached USING (iata)
