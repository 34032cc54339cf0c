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
cells AS (
    SELECT CAST(floor(latitude) AS INTEGER) AS cell_lat,
           CASE WHEN CAST(floor(longitude) AS INTEGER) = 180 THEN -180 ELSE CAST(floor(longitude) AS INTEGER) END AS cell_lon,
           count(*) AS events
    FROM staging_view WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY 1, 2 HAVING count(*) >= 3
),
nodes AS (SELECT (cell_lat + 1000) * 10000 + (cell_lon + 1000) AS node, cell_lat, cell_lon, events FROM cells),
edges AS (
    SELECT a.node AS src, b.node AS dst FROM nodes a JOIN nodes b
      ON a.node <> b.node AND abs(a.cell_lat - b.cell_lat) <= 1
     AND least(abs(a.cell_lon - b.cell_lon), 360 - abs(a.cell_lon - b.cell_lon)) <= 1
),
reach(node, root) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT e.dst, r.root FROM reach r JOIN edges e ON e.src = r.node
),
labels AS (SELECT node, min(root) AS component FROM reach GROUP BY node),
clusters AS (
    SELECT l.component, count(*) AS cluster_cells, sum(n.events) AS cluster_events
    FROM labels l JOIN nodes n USING (node) GROUP BY l.component
)
SELECT n.cell_lat, n.cell_lon,
       CAST(c.component // 10000 - 1000 AS VARCHAR) || ':' || CAST(c.component % 10000 - 1000 AS VARCHAR) AS cluster_id,
       CAST(c.cluster_cells AS INTEGER) AS cluster_cells, CAST(c.cluster_events AS BIGINT) AS cluster_events
FROM nodes n JOIN labels l USING (node) JOIN clusters c ON l.component = c.component
