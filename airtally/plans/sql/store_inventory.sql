WITH loaded AS (
    SELECT 'flights' AS dataset, pulled_at FROM feed
    UNION ALL SELECT 'airports', pulled_at FROM airport_lists
    UNION ALL SELECT 'airlines', pulled_at FROM airline_lists
)
SELECT dataset, strftime(pulled_at, '%Y-%m-%d') AS situationdate,
       strftime(pulled_at, '%H') AS heure, count(*) AS row_count,
       count(DISTINCT pulled_at) AS snapshots, max(pulled_at) AS newest
FROM loaded
GROUP BY ALL
