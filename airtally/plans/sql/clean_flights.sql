SELECT * EXCLUDE (current_datetime, situationdate, heure) FROM clean
