SELECT * FROM stamped
