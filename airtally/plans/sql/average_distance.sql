SELECT pulled_at, continent, avg(distance) AS avg_distance
FROM routed
WHERE continent IS NOT NULL
GROUP BY ALL
