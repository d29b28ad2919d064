SELECT * FROM ${regional_counts}
QUALIFY row_number() OVER (
    PARTITION BY pulled_at, continent
    ORDER BY num_regional_flights DESC, airline_name NULLS FIRST) = 1
