WITH {catalogue}, {snapshot_rows},
archived AS (
    SELECT id, CASE WHEN json_type(properties, '$.updated') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(properties, '$.updated') AS BIGINT) END AS updated,
           CASE WHEN json_type(properties, '$.mag') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(properties, '$.mag') AS DOUBLE) END AS magnitude,
           CASE WHEN json_type(body, '$.metadata.generated') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.metadata.generated') AS BIGINT) END AS document_time
    FROM raw_rows JOIN feed_polls USING (poll_id) WHERE id IS NOT NULL
),
best AS (
    SELECT * FROM archived
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC NULLS LAST, document_time DESC NULLS LAST, magnitude DESC NULLS LAST) = 1
),
held AS (
    SELECT id, CAST(json_extract(properties, '$.updated') AS BIGINT) AS updated, CAST(json_extract(properties, '$.mag') AS DOUBLE) AS magnitude
    FROM upserted
),
compared AS (
    SELECT h.id AS held_id, b.id AS found_id, h.updated AS held_updated, h.magnitude AS held_magnitude, b.* EXCLUDE (id),
           h.id IS NULL OR coalesce(b.updated > h.updated, b.updated IS NOT NULL AND h.updated IS NULL AND b.id IS NOT NULL) AS enters
    FROM held h FULL JOIN best b ON h.id = b.id
)
SELECT coalesce(held_id, found_id) AS id, CASE WHEN enters THEN 'archive' ELSE 'table' END AS source,
       CASE WHEN enters THEN updated ELSE held_updated END AS updated,
       CASE WHEN enters THEN magnitude ELSE held_magnitude END AS magnitude,
       CASE WHEN enters THEN document_time END AS document_time
FROM compared
