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
daily AS (SELECT CAST(event_timestamp AS DATE) AS d, count(*) AS n FROM staging_view
          WHERE event_timestamp IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM daily)
SELECT cal.d AS event_date, CAST(COALESCE(daily.n, 0) AS BIGINT) AS events,
       CAST((SELECT COALESCE(sum(n), 0) FROM daily x WHERE x.d BETWEEN cal.d - 6 AND cal.d) AS BIGINT) AS events_7d
FROM cal LEFT JOIN daily ON cal.d = daily.d
