WITH listed AS (
    SELECT 'airports' AS lookup, iata AS code, count(*) AS copies,
           count(DISTINCT (name, icao, latitude, longitude, country, altitude)) AS variants,
           (SELECT count(*) FROM clean WHERE origin_airport_iata = iata)
               + (SELECT count(*) FROM clean WHERE destination_airport_iata = iata) AS uses
    FROM usable_airports
    WHERE iata IS NOT NULL
    GROUP BY iata
    UNION ALL
    SELECT 'airlines', icao, count(*), count(DISTINCT (name, code)),
           (SELECT count(*) FROM clean WHERE airline_icao = icao)
    FROM airlines
    WHERE icao <> 'N/A'
    GROUP BY icao
)
SELECT *, uses * (copies - 1) AS extra_matches FROM listed WHERE copies > 1
