WITH reduced AS (
    SELECT * FROM (
        SELECT load_id, load_time AS loaded_at, id, type, properties, geometry,
               CAST(json_extract(properties, '$.updated') AS BIGINT) AS updated,
               row_number() OVER (PARTITION BY load_id, id
                                  ORDER BY CAST(json_extract(properties, '$.updated') AS BIGINT) DESC NULLS LAST,
                                           properties DESC NULLS LAST, geometry DESC NULLS LAST) AS rn
        FROM load_features JOIN (SELECT load_id, min(loaded_at) AS load_time FROM load_features GROUP BY load_id) USING (load_id))
    WHERE rn = 1
),
versions AS (
    SELECT id, 0 AS src, loaded_at, NULL::BIGINT AS load_id,
           CAST(json_extract(properties, '$.updated') AS BIGINT) AS updated, properties, geometry FROM quake_raw
    UNION ALL SELECT id, 1, loaded_at, load_id, updated, properties, geometry FROM reduced
),
lagged AS (
    SELECT *, lag(src) OVER w AS prev_src, lag(updated) OVER w AS previous_updated,
              lag(properties) OVER w AS prev_p, lag(geometry) OVER w AS prev_g
    FROM versions WINDOW w AS (PARTITION BY id ORDER BY src, loaded_at, load_id)
)
SELECT load_id, id,
       CASE WHEN prev_src IS NULL THEN 'insert' ELSE 'update' END AS change,
       previous_updated, updated
FROM lagged
WHERE src = 1 AND (prev_src IS NULL OR prev_p IS DISTINCT FROM properties OR prev_g IS DISTINCT FROM geometry)
