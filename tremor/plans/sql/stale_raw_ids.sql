SELECT id, loaded_at, make_timestamp(CAST(json_extract(properties, '$.time') AS BIGINT) * 1000) AS event_timestamp
FROM quake_raw WHERE id NOT IN (SELECT id FROM load_features)
