SELECT origin_airport_iata, destination_airport_iata, count(*) AS estimated_rows,
       (SELECT count(*) FROM clean) AS total_rows
FROM clean
GROUP BY origin_airport_iata, destination_airport_iata
HAVING count(*) >= (SELECT count(*) FROM clean) * 0.0015::DOUBLE
