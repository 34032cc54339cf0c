SELECT json_extract_string(properties, '$.net') AS net, CAST(count(*) AS BIGINT) AS events,
       avg(CAST(json_extract(properties, '$.mag') AS DOUBLE)) AS mean_magnitude,
       max(CAST(json_extract(properties, '$.mag') AS DOUBLE)) AS max_magnitude,
       CAST(count(*) FILTER (WHERE json_extract_string(properties, '$.status') = 'automatic') AS BIGINT) AS automatic,
       CAST(count(*) FILTER (WHERE json_extract_string(properties, '$.status') = 'reviewed') AS BIGINT) AS reviewed,
       CAST(count(*) FILTER (WHERE json_extract_string(properties, '$.status') = 'deleted') AS BIGINT) AS deleted
FROM quake_raw GROUP BY 1
