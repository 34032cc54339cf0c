WITH records AS (
    SELECT id, properties, geometry, loaded_at, NULL::BIGINT AS load_id, 0 AS src FROM quake_raw
    UNION ALL
    SELECT id, properties, geometry, load_time, load_id, 1 FROM (
        SELECT l.*, t.load_time,
               row_number() OVER (PARTITION BY load_id, id
                                  ORDER BY CAST(json_extract(properties, '$.updated') AS BIGINT) DESC NULLS LAST,
                                           properties DESC NULLS LAST, geometry DESC NULLS LAST) AS rn
        FROM load_features l
        JOIN (SELECT load_id, min(loaded_at) AS load_time FROM load_features GROUP BY load_id) t USING (load_id))
    WHERE rn = 1
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY src, loaded_at, load_id) AS n FROM records
),
kept AS (
    SELECT a.* FROM numbered a LEFT JOIN numbered b ON a.id = b.id AND b.n = a.n - 1
    WHERE b.id IS NULL OR a.properties IS DISTINCT FROM b.properties OR a.geometry IS DISTINCT FROM b.geometry
)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY n) AS INTEGER) AS version, properties, geometry,
       loaded_at AS valid_from, lead(loaded_at) OVER (PARTITION BY id ORDER BY n) AS valid_to
FROM kept
