SELECT * EXCLUDE (pulled_at) FROM stamped
