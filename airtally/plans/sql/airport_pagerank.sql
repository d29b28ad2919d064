WITH RECURSIVE edges AS (
    SELECT origin_airport_iata AS source, destination_airport_iata AS target,
           count(DISTINCT flight_id) / sum(count(DISTINCT flight_id)) OVER (PARTITION BY source)
               AS share
    FROM clean
    WHERE source <> target
    GROUP BY source, target
), nodes AS (
    SELECT source AS iata FROM edges UNION SELECT target FROM edges
), scores (iteration, iata, score) AS (
    SELECT 0, iata, 1 / count(*) OVER () FROM nodes
    UNION ALL
    SELECT iteration + 1, iata,
           0.85 * coalesce(received, 0) + (0.15 + 0.85 * sum(
               CASE WHEN iata IN (SELECT source FROM edges) THEN 0 ELSE score END) OVER ()
           ) / count(*) OVER ()
    FROM scores
    LEFT JOIN (
        SELECT target, sum(score * share) AS received
        FROM scores JOIN edges ON source = iata
        GROUP BY target
    ) ON target = iata
    WHERE iteration < 20
)
SELECT iata, score FROM scores WHERE iteration = 20
