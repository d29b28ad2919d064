WITH calendar AS (
    SELECT pulled_at, lag(pulled_at) OVER w AS snapshot_before,
           lag(count(DISTINCT flight_id), 1, 0) OVER w AS active_before
    FROM feed
    GROUP BY pulled_at
    WINDOW w AS (ORDER BY pulled_at)
), presence AS (
    SELECT s.*, c.active_before, b.flight_id IS NOT NULL AS was_there,
           s.pulled_at = min(s.pulled_at) OVER (PARTITION BY s.flight_id) AS is_first
    FROM sightings s
    JOIN calendar c ON c.pulled_at = s.pulled_at
    LEFT JOIN sightings b ON b.flight_id = s.flight_id AND b.pulled_at = c.snapshot_before
)
SELECT pulled_at, count(*) AS active, count(*) FILTER (was_there) AS continued,
       count(*) FILTER (is_first) AS started,
       count(*) FILTER (NOT was_there AND NOT is_first) AS returned,
       active_before - continued AS vanished
FROM presence
GROUP BY pulled_at, active_before
