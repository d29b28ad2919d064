SELECT pulled_at, country, aircraft_code, count(*) AS num_active_flights FROM operated GROUP BY ALL
