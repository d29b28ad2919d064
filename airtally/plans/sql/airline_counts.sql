SELECT pulled_at, airline_icao, count(*) AS active_flights FROM clean GROUP BY ALL
