SELECT situationdate, heure, count(*) AS rows_before,
       count(*) - count(DISTINCT (flight_id, pulled_at, landed_at)) AS exact_repeats,
       count(DISTINCT (flight_id, pulled_at, landed_at))
           - count(DISTINCT (flight_id, pulled_at)) AS superseded,
       count(DISTINCT (flight_id, pulled_at)) AS rows_after
FROM stamped
GROUP BY ALL
