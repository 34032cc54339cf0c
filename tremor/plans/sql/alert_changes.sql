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
lagged AS (
    SELECT id, load_id, json_extract_string(properties, '$.alert') AS alert,
           lag(json_extract_string(properties, '$.alert')) OVER w AS previous_alert,
           row_number() OVER w AS k
    FROM reduced WINDOW w AS (PARTITION BY id ORDER BY loaded_at, load_id)
)
SELECT id, load_id, previous_alert, alert FROM lagged WHERE k > 1 AND previous_alert IS DISTINCT FROM alert
