WITH timed AS (
    SELECT l.*, t.load_time FROM load_features l
    JOIN (SELECT load_id, min(loaded_at) AS load_time FROM load_features GROUP BY load_id) t USING (load_id)),
per_load AS (
    SELECT load_id, min(loaded_at) AS loaded_at, count(*) AS records, count(DISTINCT id) AS distinct_ids
    FROM load_features GROUP BY load_id),
first_seen AS (
    SELECT id, arg_min(load_id, (load_time, load_id)) AS load_id FROM timed
    WHERE id NOT IN (SELECT id FROM quake_raw) GROUP BY id),
new_ids AS (SELECT load_id, count(*) AS new_ids FROM first_seen GROUP BY load_id)
SELECT p.load_id, p.loaded_at, CAST(p.records AS BIGINT) AS records, CAST(p.distinct_ids AS BIGINT) AS distinct_ids,
       CAST(p.records - p.distinct_ids AS BIGINT) AS repeated_records, CAST(COALESCE(n.new_ids, 0) AS BIGINT) AS new_ids
FROM per_load p LEFT JOIN new_ids n ON p.load_id = n.load_id
