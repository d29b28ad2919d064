WITH objects AS (
    SELECT feed, strftime(pulled_at, '%Y-%m-%d') AS situationdate, payload,
           count(*) OVER (PARTITION BY feed, situationdate) AS total
    FROM ${_lines}
    WHERE is_object
), carried AS (
    SELECT feed, situationdate, total, unnest(list_distinct(json_keys(payload))) AS key FROM objects
)
SELECT feed, situationdate, key,
       CASE feed
           WHEN 'airlines' THEN key IN ('name', 'code', 'icao', 'Name', 'Code', 'ICAO')
           WHEN 'airports' THEN key IN (SELECT column_name FROM (DESCRIBE airports))
           ELSE key IN (SELECT column_name FROM (DESCRIBE flights))
                AND key NOT IN ('pulled_at', 'landed_at')
       END AS declared,
       count(*) AS lines, count(*) / max(total) AS share
FROM carried
GROUP BY feed, situationdate, key
