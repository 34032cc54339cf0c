WITH {catalogue},
ranks AS (
    SELECT load_id, row_number() OVER (ORDER BY min(load_time), load_id) AS n FROM timed GROUP BY load_id
),
runs AS (SELECT load_id, n FROM ranks UNION ALL SELECT NULL, 0),
held AS (
    SELECT r.n, v.properties
    FROM runs r JOIN (SELECT versions.*, coalesce(ranks.n, 0) AS since FROM versions LEFT JOIN ranks USING (load_id)) v ON v.since <= r.n
    QUALIFY row_number() OVER (PARTITION BY r.n, v.id ORDER BY v.since DESC) = 1
),
marts AS (
    SELECT n, CAST(make_timestamp(CAST(json_extract(properties, '$.time') AS BIGINT) * 1000) AS DATE) AS event_date, count(*) AS total,
           max(CAST(json_extract(properties, '$.mag') AS DOUBLE)) AS strongest,
           count_if(CAST(json_extract(properties, '$.tsunami') AS INTEGER) > 0) AS warnings
    FROM held GROUP BY ALL
),
changes AS (
    SELECT coalesce(a.n, b.n + 1) AS n, coalesce(a.event_date, b.event_date) AS event_date, b.total AS total_before, a.total AS total_after,
           b.strongest AS max_magnitude_before, a.strongest AS max_magnitude_after,
           CAST(b.warnings AS BIGINT) AS tsunami_warnings_before, CAST(a.warnings AS BIGINT) AS tsunami_warnings_after
    FROM marts a FULL JOIN marts b ON a.n = b.n + 1 AND a.event_date IS NOT DISTINCT FROM b.event_date
)
SELECT load_id, changes.* EXCLUDE (n) FROM changes JOIN ranks USING (n)
WHERE total_before IS DISTINCT FROM total_after OR max_magnitude_before IS DISTINCT FROM max_magnitude_after
   OR tsunami_warnings_before IS DISTINCT FROM tsunami_warnings_after
