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
flat AS (
    SELECT poll_id, endpoint_id, requested_at, position,
           CASE WHEN json_type(e, '$.id') = 'VARCHAR' THEN json_extract_string(e, '$.id') END AS id,
           CASE WHEN json_type(e, '$.properties.mag') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER', 'UINTEGER') THEN CAST(json_extract(e, '$.properties.mag') AS DOUBLE) END AS properties_mag,
           CASE WHEN json_type(e, '$.properties.place') = 'VARCHAR' THEN json_extract_string(e, '$.properties.place') END AS properties_place,
           CASE WHEN json_type(e, '$.properties.time') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER', 'UINTEGER') THEN CAST(json_extract(e, '$.properties.time') AS BIGINT) END AS properties_time,
           CASE WHEN json_type(e, '$.properties.updated') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER', 'UINTEGER') THEN CAST(json_extract(e, '$.properties.updated') AS BIGINT) END AS properties_updated,
           CASE WHEN json_type(e, '$.properties.tz') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER', 'UINTEGER') THEN CAST(json_extract(e, '$.properties.tz') AS INTEGER) END AS properties_tz,
           CASE WHEN json_type(e, '$.properties.url') = 'VARCHAR' THEN json_extract_string(e, '$.properties.url') END AS properties_url,
           CASE WHEN json_type(e, '$.properties.detail') = 'VARCHAR' THEN json_extract_string(e, '$.properties.detail') END AS properties_detail
    FROM elems
)
SELECT poll_id, position, id, properties_mag, properties_place, properties_time, properties_updated, properties_tz, properties_url, properties_detail FROM flat
