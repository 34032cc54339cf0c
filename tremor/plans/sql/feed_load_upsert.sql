WITH timed AS (
    SELECT l.*, t.load_time
    FROM load_features l
    JOIN (SELECT load_id, min(loaded_at) AS load_time FROM load_features GROUP BY load_id) t USING (load_id)
),
reduced AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY load_id, id
                                     ORDER BY CAST(json_extract(properties, '$.updated') AS BIGINT) DESC NULLS LAST,
                                              properties DESC NULLS LAST, geometry DESC NULLS LAST) AS rn
        FROM timed)
    WHERE rn = 1
),
versions AS (
    SELECT id, type, properties, geometry, loaded_at, 0 AS src, loaded_at AS load_time, NULL::BIGINT AS load_id
    FROM quake_raw
    UNION ALL
    SELECT id, type, properties, geometry, loaded_at, 1, load_time, load_id FROM reduced
)
SELECT id, type, properties, geometry, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY src DESC, load_time DESC, load_id DESC) AS k FROM versions)
WHERE k = 1
