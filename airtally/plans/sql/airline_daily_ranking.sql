WITH daily AS (
    SELECT situationdate, airline_icao, count(DISTINCT flight_id) AS flights,
           flights / sum(flights) OVER (PARTITION BY situationdate) AS share,
           rank() OVER (PARTITION BY situationdate ORDER BY flights DESC)::INT AS rank
    FROM clean
    GROUP BY situationdate, airline_icao
)
SELECT d.situationdate, d.airline_icao,
       (SELECT min(name) FROM airlines WHERE icao = d.airline_icao) AS airline_name,
       d.flights, d.share, d.rank, b.rank - d.rank AS rank_gain
FROM daily d
LEFT JOIN daily b
  ON b.airline_icao = d.airline_icao AND b.situationdate::DATE = d.situationdate::DATE - 1
