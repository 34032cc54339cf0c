SELECT poll_id, endpoint_id,
       CASE WHEN status_code IS NULL THEN 'no_response'
            WHEN status_code <> 200 THEN 'http_error'
            WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json'
            WHEN json_type(body) <> 'OBJECT' OR json_type(body, '$.features') IS DISTINCT FROM 'ARRAY'
                 OR json_array_length(body, '$.features') = 0 THEN 'no_features'
            ELSE 'ok' END AS outcome,
       CAST(CASE WHEN status_code = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
                      AND json_type(body, '$.features') = 'ARRAY'
                 THEN json_array_length(body, '$.features') ELSE 0 END AS INTEGER) AS feature_count
FROM feed_polls
