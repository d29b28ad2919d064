SELECT country,
       CASE WHEN override_code IS NOT NULL THEN 'override'
            WHEN standard_code IS NOT NULL THEN 'standard' ELSE 'none' END AS source,
       coalesce(override_code, standard_code) AS code, continent, count(*) AS airport_rows
FROM resolved_airports
GROUP BY ALL
