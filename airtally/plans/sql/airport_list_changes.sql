WITH steps AS (
    SELECT pulled_at AS later, lag(pulled_at) OVER (ORDER BY pulled_at) AS earlier
    FROM (SELECT DISTINCT pulled_at FROM airport_lists)
    QUALIFY earlier IS NOT NULL
), listed AS (
    SELECT pulled_at, iata,
           list_sort(list(DISTINCT altitude)) AS altitudes,
           list_sort(list(DISTINCT country)) AS countries,
           list_sort(list(DISTINCT icao)) AS icaos,
           list_sort(list(DISTINCT latitude)) AS latitudes,
           list_sort(list(DISTINCT longitude)) AS longitudes,
           list_sort(list(DISTINCT name)) AS names
    FROM airport_lists
    WHERE iata <> 'N/A'
    GROUP BY ALL
)
SELECT later AS pulled_at, iata,
       CASE WHEN a.names IS NULL THEN 'added' WHEN b.names IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       CASE WHEN change = 'changed' THEN concat_ws(',',
           CASE WHEN a.altitudes IS DISTINCT FROM b.altitudes THEN 'altitude' END,
           CASE WHEN a.countries IS DISTINCT FROM b.countries THEN 'country' END,
           CASE WHEN a.icaos IS DISTINCT FROM b.icaos THEN 'icao' END,
           CASE WHEN a.latitudes IS DISTINCT FROM b.latitudes THEN 'latitude' END,
           CASE WHEN a.longitudes IS DISTINCT FROM b.longitudes THEN 'longitude' END,
           CASE WHEN a.names IS DISTINCT FROM b.names THEN 'name' END) END AS changed_columns
FROM (SELECT * FROM listed JOIN steps ON pulled_at = earlier) a
FULL JOIN (SELECT * FROM listed JOIN steps ON pulled_at = later) b USING (later, iata)
WHERE changed_columns IS DISTINCT FROM ''
