SELECT *, row_number() OVER (
              PARTITION BY pulled_at, country
              ORDER BY num_active_flights DESC, aircraft_code NULLS FIRST)::INT AS rank
FROM ${model_counts}
QUALIFY rank <= 3
ORDER BY pulled_at, country NULLS FIRST, rank
