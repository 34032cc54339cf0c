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
),
emergency AS (
    SELECT earthquake_id, event_timestamp, significance_score,
           CASE WHEN significance_score >= 800 THEN 'Critical' WHEN significance_score >= 600 THEN 'Emergency'
                WHEN significance_score >= 400 THEN 'Warning' WHEN significance_score >= 200 THEN 'Noticeable'
                ELSE 'Routine' END AS emergency_level,
           location_description, review_status, stations_count AS station_has_effected
    FROM staging_view
    WHERE COALESCE(significance_score >= 400 OR has_tsunami_warning, false)
),
dashboard AS (
    SELECT c.earthquake_id, c.event_timestamp, c.magnitude, c.magnitude_category,
           regexp_replace(CAST(CAST(c.latitude AS DECIMAL(18,10)) AS VARCHAR), '\.?0+$', '') || ',' || regexp_replace(CAST(CAST(c.longitude AS DECIMAL(18,10)) AS VARCHAR), '\.?0+$', '') AS location_coordinates,
           c.region_name, COALESCE(e.emergency_level, 'Routine') AS emergency_level, e.station_has_effected
    FROM categories c LEFT JOIN emergency e ON c.earthquake_id = e.earthquake_id
)
SELECT CAST(event_timestamp AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS event_count, max(magnitude) AS max_magnitude
FROM dashboard GROUP BY 1
