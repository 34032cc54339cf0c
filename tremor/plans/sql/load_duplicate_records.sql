SELECT load_id, id, CAST(count(*) AS BIGINT) AS records,
       CAST(count(DISTINCT (properties, geometry)) AS BIGINT) AS distinct_records,
       max(CAST(json_extract(properties, '$.updated') AS BIGINT)) AS max_updated
FROM load_features GROUP BY load_id, id HAVING count(*) > 1
