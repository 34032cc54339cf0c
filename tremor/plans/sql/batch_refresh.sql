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
),
upserted AS (
    SELECT id, type, properties, geometry, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY src DESC, load_time DESC, load_id DESC) AS k FROM versions)
WHERE k = 1
),
staging_view AS (
    SELECT
        id AS earthquake_id,
        json_extract_string(properties, '$.place') AS location_description,
        make_timestamp(CAST(json_extract(properties, '$.time') AS BIGINT) * 1000) AS event_timestamp,
        make_timestamp(CAST(json_extract(properties, '$.time') AS BIGINT) * 1000) AS updated_timestamp,
        json_extract_string(properties, '$.type') AS event_type,
        CAST(json_extract(properties, '$.mag') AS DOUBLE) AS magnitude,
        json_extract_string(properties, '$.magType') AS magnitude_type,
        CAST(json_extract(properties, '$.sig') AS INTEGER) AS significance_score,
        COALESCE(json_extract_string(properties, '$.alert'), 'unrated') AS alert_level,
        CAST(json_extract(properties, '$.tsunami') AS INTEGER) > 0 AS has_tsunami_warning,
        CAST(json_extract(geometry, '$.coordinates[0]') AS DOUBLE) AS longitude,
        CAST(json_extract(geometry, '$.coordinates[1]') AS DOUBLE) AS latitude,
        CAST(json_extract(geometry, '$.coordinates[2]') AS DOUBLE) AS depth_km,
        json_extract_string(properties, '$.status') AS review_status,
        CAST(json_extract(properties, '$.nst') AS INTEGER) AS stations_count
    FROM upserted
),
counts AS (
    SELECT 'not_null' AS check_name, 'earthquake_id' AS column_name, count(*) FILTER (WHERE earthquake_id IS NULL) AS failures FROM staging_view
    UNION ALL SELECT 'not_null', 'location_description', count(*) FILTER (WHERE location_description IS NULL) FROM staging_view
    UNION ALL SELECT 'not_null', 'event_type', count(*) FILTER (WHERE event_type IS NULL) FROM staging_view
    UNION ALL SELECT 'not_null', 'review_status', count(*) FILTER (WHERE review_status IS NULL) FROM staging_view
    UNION ALL SELECT 'not_null', 'alert_level', count(*) FILTER (WHERE alert_level IS NULL) FROM staging_view
    UNION ALL SELECT 'accepted_values', 'review_status',
        count(*) FILTER (WHERE review_status NOT IN ('automatic', 'reviewed', 'deleted')) FROM staging_view
    UNION ALL SELECT 'accepted_values', 'alert_level',
        count(*) FILTER (WHERE alert_level NOT IN ('green', 'yellow', 'orange', 'red', 'unrated')) FROM staging_view
    UNION ALL SELECT 'unique', 'earthquake_id', (SELECT count(*) FROM (SELECT earthquake_id FROM staging_view
        WHERE earthquake_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
)
SELECT check_name, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM counts
