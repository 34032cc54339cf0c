SELECT json_extract_string(properties, '$.net') AS net, json_extract_string(properties, '$.magType') AS magnitude_type,
       CAST(count(*) AS BIGINT) AS events,
       avg(CAST(json_extract(properties, '$.mag') AS DOUBLE)) AS mean_magnitude,
       max(CAST(json_extract(properties, '$.mag') AS DOUBLE)) AS max_magnitude,
       count(*) FILTER (WHERE json_extract_string(properties, '$.status') = 'reviewed') / count(*) AS reviewed_share
FROM quake_raw GROUP BY 1, 2
