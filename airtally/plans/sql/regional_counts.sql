SELECT pulled_at, continent, airline_name, count(*) AS num_regional_flights
FROM operated
WHERE continent = dest_continent
GROUP BY ALL
