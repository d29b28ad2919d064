SELECT feed, file_name, pulled_at, count(*) FILTER (is_object) AS readable,
       count(*) FILTER (regexp_full_match(payload, '\s*')) AS blank,
       count(*) FILTER (NOT is_object AND regexp_matches(payload, '^\s*\{')) AS broken_object,
       count(*) - readable - blank - broken_object AS not_an_object
FROM ${_lines}
GROUP BY feed, file_name, pulled_at
