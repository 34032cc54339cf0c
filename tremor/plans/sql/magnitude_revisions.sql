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
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at, load_id) AS k,
              count(*) OVER (PARTITION BY id) AS loads
    FROM reduced
)
SELECT f.id, CAST(f.loads AS BIGINT) AS loads,
       CAST(json_extract(f.properties, '$.mag') AS DOUBLE) AS first_magnitude,
       CAST(json_extract(l.properties, '$.mag') AS DOUBLE) AS last_magnitude,
       CAST(json_extract(l.properties, '$.mag') AS DOUBLE) - CAST(json_extract(f.properties, '$.mag') AS DOUBLE) AS magnitude_change
FROM ordered f JOIN ordered l ON f.id = l.id AND f.k = 1 AND l.k = l.loads
