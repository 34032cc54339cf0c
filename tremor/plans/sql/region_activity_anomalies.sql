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
daily AS (
    SELECT trim(split_part(location_description, ',', 2), ' ') AS region_name,
           CAST(event_timestamp AS DATE) AS event_date, count(*) AS events
    FROM staging_view
    WHERE event_timestamp IS NOT NULL AND trim(split_part(location_description, ',', 2), ' ') <> ''
    GROUP BY 1, 2
)
SELECT d.region_name, d.event_date, CAST(d.events AS BIGINT) AS events,
       COALESCE(sum(p.events), 0) / 30.0 AS trailing_mean,
       d.events >= 3 AND d.events * 30 >= 3.0 * COALESCE(sum(p.events), 0) AS is_anomaly
FROM daily d LEFT JOIN daily p
  ON p.region_name = d.region_name AND p.event_date BETWEEN d.event_date - 30 AND d.event_date - 1
GROUP BY d.region_name, d.event_date, d.events
