WITH staging_view AS (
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
    FROM quake_raw
),
rated AS (SELECT alert_level, CAST(count(*) AS BIGINT) AS event_count FROM staging_view
          WHERE alert_level IN ('green', 'yellow', 'orange', 'red') GROUP BY 1)
SELECT alert_level, event_count, event_count / sum(event_count) OVER () AS share FROM rated
