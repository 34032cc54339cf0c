WITH passing AS (
    SELECT poll_id, endpoint_id, requested_at, body FROM feed_polls
    WHERE status_code = 200 AND body IS NOT NULL AND json_valid(body)
),
sized AS (
    SELECT *, CASE WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.features') = 'ARRAY'
                   THEN json_array_length(body, '$.features') ELSE 0 END AS n
    FROM passing
),
elems AS (
    SELECT poll_id, endpoint_id, requested_at, CAST(k AS INTEGER) AS position,
           json_extract(body, '$.features[' || k || ']') AS e
    FROM (SELECT *, unnest(range(CAST(n AS BIGINT))) AS k FROM sized)
),
raw_rows AS (
    SELECT poll_id, position, CASE WHEN json_type(e, '$.id') = 'VARCHAR' THEN json_extract_string(e, '$.id') END AS id, CASE WHEN json_type(e, '$.type') = 'VARCHAR' THEN json_extract_string(e, '$.type') END AS type,
           CASE WHEN json_type(e, '$.properties') IS NOT NULL AND json_type(e, '$.properties') <> 'NULL'
                THEN CAST(json_extract(e, '$.properties') AS VARCHAR) END AS properties,
           CASE WHEN json_type(e, '$.geometry') IS NOT NULL AND json_type(e, '$.geometry') <> 'NULL'
                THEN CAST(json_extract(e, '$.geometry') AS VARCHAR) END AS geometry
    FROM elems
    WHERE json_type(e) = 'OBJECT'
)
SELECT id, type, properties, geometry, poll_id AS last_poll_id FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY poll_id DESC,
        CAST(json_extract(properties, '$.updated') AS BIGINT) DESC NULLS LAST, position DESC) AS k
    FROM raw_rows WHERE id IS NOT NULL)
WHERE k = 1
