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
categories AS (
    SELECT earthquake_id, event_timestamp, magnitude,
           CASE WHEN magnitude >= 8 THEN 'Great' WHEN magnitude >= 7 THEN 'Major' WHEN magnitude >= 6 THEN 'Strong'
             WHEN magnitude >= 5 THEN 'Moderate' WHEN magnitude >= 4 THEN 'Light' WHEN magnitude >= 3 THEN 'Minor'
             ELSE 'Micro' END AS magnitude_category,
           location_description, trim(split_part(location_description, ',', 2), ' ') AS region_name,
           longitude, latitude, review_status
    FROM staging_view
)
SELECT CASE WHEN s.depth_km IS NULL THEN 'unknown' WHEN s.depth_km < 70 THEN 'shallow'
            WHEN s.depth_km < 300 THEN 'intermediate' ELSE 'deep' END AS depth_class,
       c.magnitude_category, CAST(count(*) AS BIGINT) AS events
FROM categories c JOIN staging_view s ON c.earthquake_id = s.earthquake_id GROUP BY 1, 2
