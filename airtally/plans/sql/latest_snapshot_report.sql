SELECT * FROM ${published_answers} WHERE pulled_at = (SELECT max(pulled_at) FROM feed)
