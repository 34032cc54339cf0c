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
located AS (
    SELECT earthquake_id AS id, magnitude, latitude, longitude, epoch_us(event_timestamp) // 1000 AS t
    FROM staging_view
    WHERE event_timestamp IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
mains AS (SELECT * FROM located WHERE magnitude >= 6)
SELECT m.id AS earthquake_id, m.magnitude, CAST(count(f.id) AS BIGINT) AS followers,
       max(f.magnitude) AS max_follower_magnitude
FROM mains m LEFT JOIN located f
  ON f.t > m.t AND f.t <= m.t + CAST(7 AS BIGINT) * 86400000 AND 2 * 6371.0 * asin(sqrt(least(1.0, power(sin((radians(f.latitude) - radians(m.latitude)) / 2), 2) + cos(radians(m.latitude)) * cos(radians(f.latitude)) * power(sin((radians(f.longitude) - radians(m.longitude)) / 2), 2)))) <= 100.0
GROUP BY m.id, m.magnitude
