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
felt AS (
    SELECT id, CAST(json_extract(properties, '$.felt') AS INTEGER) AS felt,
           CAST(json_extract(properties, '$.cdi') AS DOUBLE) AS cdi
    FROM quake_raw
),
located AS (
    SELECT s.earthquake_id AS id, s.magnitude, s.latitude, s.longitude,
           epoch_us(s.event_timestamp) // 1000 AS t, x.felt, x.cdi
    FROM staging_view s JOIN felt x ON x.id = s.earthquake_id
    WHERE s.event_timestamp IS NOT NULL AND s.latitude IS NOT NULL AND s.longitude IS NOT NULL
),
pairs AS (
    SELECT m.id AS earthquake_id, f.felt, f.cdi, 2 * 6371.0 * asin(sqrt(least(1.0, power(sin((radians(f.latitude) - radians(m.latitude)) / 2), 2) + cos(radians(m.latitude)) * cos(radians(f.latitude)) * power(sin((radians(f.longitude) - radians(m.longitude)) / 2), 2)))) AS d
    FROM located m JOIN located f
      ON m.magnitude >= 6 AND f.t > m.t AND f.t <= m.t + CAST(7 AS BIGINT) * 86400000
)
SELECT earthquake_id, CAST(least(floor(d / 25.0), 3) AS INTEGER) AS ring,
       CAST(count(*) AS BIGINT) AS followers,
       CAST(count(*) FILTER (WHERE felt > 0) AS BIGINT) AS felt_followers,
       CAST(COALESCE(sum(felt), 0) AS BIGINT) AS felt_reports,
       max(cdi) AS max_cdi
FROM pairs WHERE d <= 100.0
GROUP BY 1, 2
