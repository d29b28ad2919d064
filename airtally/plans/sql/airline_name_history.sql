WITH calendar AS (
    SELECT pulled_at, lag(pulled_at) OVER w AS pull_before, lead(pulled_at) OVER w AS pull_after
    FROM (SELECT DISTINCT pulled_at FROM airline_lists)
    WINDOW w AS (ORDER BY pulled_at)
), listings AS (
    SELECT icao, pulled_at, min(name) AS name FROM airline_lists WHERE icao <> 'N/A' GROUP BY ALL
), marked AS (
    SELECT *, CASE WHEN lag(pulled_at) OVER w = pull_before
                    AND lag(name) OVER w IS NOT DISTINCT FROM name
                   THEN NULL ELSE pulled_at END AS opens
    FROM listings JOIN calendar USING (pulled_at)
    WINDOW w AS (PARTITION BY icao ORDER BY pulled_at)
), periods AS (
    SELECT *, max(opens) OVER (PARTITION BY icao ORDER BY pulled_at) AS valid_from FROM marked
)
SELECT icao, name, valid_from, arg_max_null(pull_after, pulled_at) AS valid_to, count(*) AS pulls
FROM periods
GROUP BY ALL
