SELECT * FROM ${airline_name_counts}
QUALIFY row_number() OVER (
    PARTITION BY pulled_at ORDER BY active_flights_count DESC, airline_name NULLS FIRST) = 1
