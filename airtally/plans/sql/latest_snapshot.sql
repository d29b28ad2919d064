SELECT * EXCLUDE (pulled_at) FROM stamped WHERE pulled_at = (SELECT max(pulled_at) FROM feed)
