SELECT trim(split_part(json_extract_string(properties, '$.place'), ',', 2), ' ') AS region_name,
       CAST(make_timestamp(CAST(json_extract(properties, '$.time') AS BIGINT) * 1000) AS DATE) AS event_date,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE CAST(json_extract(properties, '$.felt') AS INTEGER) > 0) AS BIGINT) AS felt_events,
       CAST(COALESCE(sum(CAST(json_extract(properties, '$.felt') AS INTEGER)), 0) AS BIGINT) AS felt_reports,
       max(CAST(json_extract(properties, '$.cdi') AS DOUBLE)) AS max_cdi
FROM quake_raw
WHERE json_extract(properties, '$.time') IS NOT NULL AND CAST(json_extract(properties, '$.time') AS BIGINT) IS NOT NULL
GROUP BY 1, 2
