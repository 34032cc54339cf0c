WITH RECURSIVE staging_view AS (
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
    SELECT earthquake_id AS id, latitude, longitude, epoch_us(event_timestamp) // 1000 AS t
    FROM staging_view
    WHERE event_timestamp IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
edges AS (
    SELECT a.id AS src, b.id AS dst FROM located a JOIN located b
      ON a.id <> b.id AND abs(a.t - b.t) <= CAST(3 AS BIGINT) * 86400000 AND 2 * 6371.0 * asin(sqrt(least(1.0, power(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude)) * power(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)))) <= 50.0
),
reach(node, root) AS (
    SELECT id, id FROM located
    UNION
    SELECT e.dst, r.root FROM reach r JOIN edges e ON e.src = r.node
),
labels AS (SELECT node, min(root) AS component FROM reach GROUP BY node),
seqs AS (
    SELECT l.component, arg_min(x.id, (x.t, x.id)) AS sequence_id, count(*) AS sequence_size
    FROM labels l JOIN located x ON x.id = l.node GROUP BY l.component
)
SELECT l.node AS earthquake_id, s.sequence_id, CAST(s.sequence_size AS BIGINT) AS sequence_size
FROM labels l JOIN seqs s USING (component)
