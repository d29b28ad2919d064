SELECT *, if(json_valid(payload), json_type(payload) = 'OBJECT', false) AS is_object
FROM (
    SELECT 'flights' AS feed, file_name, make_timestamp(epoch_us(pulled_at)) AS pulled_at, payload
    FROM flight_lines
    UNION ALL
    SELECT feed, file_name, make_timestamp(epoch_us(pulled_at)), payload
    FROM list_lines
    WHERE feed IN ('airports', 'airlines')
)
