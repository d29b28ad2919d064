WITH leaders AS (
    SELECT * FROM ${airline_counts}
    QUALIFY row_number() OVER (
        PARTITION BY pulled_at ORDER BY active_flights DESC, airline_icao) = 1
), streaks AS (
    SELECT *, row_number() OVER (ORDER BY pulled_at)
              - row_number() OVER (PARTITION BY airline_icao ORDER BY pulled_at) AS streak
    FROM leaders
)
SELECT min(pulled_at) AS first_snapshot, max(pulled_at) AS last_snapshot, airline_icao,
       count(*) AS snapshots, max(active_flights) AS peak_flights
FROM streaks
GROUP BY airline_icao, streak
