WITH classed AS (
    SELECT *, CASE WHEN continent IS NULL OR dest_continent IS NULL THEN 'unresolved'
                   WHEN country = dest_country THEN 'domestic'
                   WHEN continent = dest_continent THEN 'regional'
                   ELSE 'intercontinental' END AS kind
    FROM routed
)
SELECT airline_icao, count(*) FILTER (kind = 'unresolved') AS unresolved,
       count(*) FILTER (kind = 'domestic') AS domestic,
       count(*) FILTER (kind = 'regional') AS cross_border_regional,
       count(*) FILTER (kind = 'intercontinental') AS intercontinental,
       avg(distance) AS avg_distance, max(distance) AS max_distance
FROM classed
GROUP BY ALL
