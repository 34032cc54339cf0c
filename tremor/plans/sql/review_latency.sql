WITH reviewed AS (
    SELECT id, properties, CAST(json_extract(properties, '$.updated') AS BIGINT) AS updated,
           CAST(json_extract(properties, '$.time') AS BIGINT) AS t, json_extract_string(properties, '$.net') AS net,
           row_number() OVER (PARTITION BY id ORDER BY CAST(json_extract(properties, '$.updated') AS BIGINT) ASC NULLS LAST,
                                                    properties DESC) AS k
    FROM load_features WHERE json_extract_string(properties, '$.status') = 'reviewed'
)
SELECT id, net, updated AS first_reviewed_updated, updated - t AS latency_ms FROM reviewed WHERE k = 1
