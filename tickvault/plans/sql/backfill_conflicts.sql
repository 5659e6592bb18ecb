WITH history_arrays AS (
    SELECT coin_id, ingested_at,
           CASE WHEN json_type(v, '$.prices') = 'ARRAY' THEN CAST(json_extract(v, '$.prices') AS JSON[]) END AS p,
           CASE WHEN json_type(v, '$.market_caps') = 'ARRAY' THEN CAST(json_extract(v, '$.market_caps') AS JSON[]) END AS c,
           CASE WHEN json_type(v, '$.total_volumes') = 'ARRAY' THEN CAST(json_extract(v, '$.total_volumes') AS JSON[]) END AS t
    FROM (SELECT coin_id, ingested_at, CAST(payload AS JSON) AS v FROM historical_prices_raw)
    WHERE json_type(v) = 'OBJECT'
),
history_elements AS (
    SELECT coin_id, ingested_at, c, t, unnest(p) AS pe, generate_subscripts(p, 1) AS i
    FROM history_arrays
),
history_points AS (
    SELECT
        coin_id,
        epoch_ms(CAST(CASE WHEN json_type(pe -> '$[0]') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(pe -> '$[0]', '$') END AS BIGINT)) AS price_date,
        CAST(CASE WHEN json_type(pe -> '$[1]') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(pe -> '$[1]', '$') END AS DOUBLE) AS price_usd,
        CAST(CASE WHEN json_type(c[i] -> '$[1]') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(c[i] -> '$[1]', '$') END AS DOUBLE) AS market_cap_usd,
        CAST(CASE WHEN json_type(t[i] -> '$[1]') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(t[i] -> '$[1]', '$') END AS DOUBLE) AS total_volume_usd,
        ingested_at,
        CAST(i - 1 AS BIGINT) AS position
    FROM history_elements
)
SELECT coin_id, price_date AS price_time, count(*) AS n_points, count(DISTINCT price_usd) AS n_values,
       min(price_usd) AS min_price, max(price_usd) AS max_price
FROM history_points
WHERE coin_id IS NOT NULL AND price_usd IS NOT NULL
GROUP BY coin_id, price_date
HAVING count(DISTINCT price_usd) >= 2
