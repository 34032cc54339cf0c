WITH gated AS (
    SELECT endpoint_id, date_trunc('hour', requested_at) AS hour,
           CASE WHEN status_code IS DISTINCT FROM 200 OR body IS NULL OR NOT json_valid(body) THEN false
                WHEN json_type(body) <> 'OBJECT' THEN false
                WHEN json_type(body, '$.features') IS DISTINCT FROM 'ARRAY' THEN false
                ELSE json_array_length(body, '$.features') > 0 END AS usable
    FROM feed_polls
),
hourly AS (
    SELECT endpoint_id, hour, count(*) AS polls_in_hour, count(*) FILTER (WHERE usable) AS usable
    FROM gated GROUP BY 1, 2
),
calendar AS (
    SELECT endpoint_id, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour
    FROM hourly GROUP BY endpoint_id
)
SELECT c.endpoint_id, c.hour AS gap_hour, CAST(COALESCE(h.polls_in_hour, 0) AS BIGINT) AS polls_in_hour
FROM calendar c LEFT JOIN hourly h ON c.endpoint_id = h.endpoint_id AND c.hour = h.hour
WHERE COALESCE(h.usable, 0) = 0
