WITH reduced AS (
    SELECT * FROM (
        SELECT load_id, load_time AS loaded_at, id, type, properties, geometry,
               CAST(json_extract(properties, '$.updated') AS BIGINT) AS updated,
               row_number() OVER (PARTITION BY load_id, id
                                  ORDER BY CAST(json_extract(properties, '$.updated') AS BIGINT) DESC NULLS LAST,
                                           properties DESC NULLS LAST, geometry DESC NULLS LAST) AS rn
        FROM load_features JOIN (SELECT load_id, min(loaded_at) AS load_time FROM load_features GROUP BY load_id) USING (load_id))
    WHERE rn = 1
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at, load_id) AS k,
              count(*) OVER (PARTITION BY id) AS loads
    FROM reduced
),
train AS (
    SELECT json_extract_string(l.properties, '$.net') AS net,
           CAST(json_extract(f.properties, '$.mag') AS DOUBLE) AS x, CAST(json_extract(l.properties, '$.mag') AS DOUBLE) AS y
    FROM ordered f JOIN ordered l ON f.id = l.id AND f.k = 1 AND l.k = l.loads
    WHERE f.loads >= 2 AND json_extract(f.properties, '$.mag') IS NOT NULL AND CAST(json_extract(f.properties, '$.mag') AS DOUBLE) IS NOT NULL
      AND CAST(json_extract(l.properties, '$.mag') AS DOUBLE) IS NOT NULL
),
fit AS (
    SELECT net, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, min(x) AS x_lo, max(x) AS x_hi FROM train GROUP BY net
)
SELECT fit.net, CAST(fit.n AS BIGINT) AS n, fit.intercept, fit.slope,
       sqrt(avg(power(train.y - (fit.intercept + fit.slope * train.x), 2))) AS rmse
FROM fit JOIN train ON fit.net IS NOT DISTINCT FROM train.net
WHERE fit.n >= 2 AND fit.x_hi > fit.x_lo
GROUP BY fit.net, fit.n, fit.intercept, fit.slope
