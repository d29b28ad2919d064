SELECT strftime(landed_at, '%Y-%m-%d') AS landing_date, situationdate, heure,
       count(*) AS row_count, count(DISTINCT flight_id) AS flights
FROM stamped
GROUP BY ALL
