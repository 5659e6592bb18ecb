WITH arrays AS (
    SELECT coin_id, ingested_at,
           CASE WHEN json_type(v, '$.prices') = 'ARRAY' THEN CAST(json_extract(v, '$.prices') AS JSON[]) END AS p,
           CASE WHEN json_type(v, '$.market_caps') = 'ARRAY' THEN CAST(json_extract(v, '$.market_caps') AS JSON[]) END AS c,
           CASE WHEN json_type(v, '$.total_volumes') = 'ARRAY' THEN CAST(json_extract(v, '$.total_volumes') AS JSON[]) END AS t
    FROM (SELECT coin_id, ingested_at, CAST(payload AS JSON) AS v FROM historical_prices_raw)
    WHERE json_type(v) = 'OBJECT'
),
measured AS (
    SELECT coin_id, ingested_at,
           CAST(len(p) AS BIGINT) AS n_prices,
           CAST(len(c) AS BIGINT) AS n_caps,
           CAST(len(t) AS BIGINT) AS n_volumes,
           CASE WHEN p IS NULL OR c IS NULL OR t IS NULL THEN 0
                ELSE len(list_filter(
                    generate_series(1, least(len(p), len(c), len(t))),
                    lambda i: NOT ((CASE WHEN json_type(p[i] -> '$[0]') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(p[i] -> '$[0]', '$') END) IS NOT DISTINCT FROM (CASE WHEN json_type(c[i] -> '$[0]') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(c[i] -> '$[0]', '$') END)
                              AND (CASE WHEN json_type(p[i] -> '$[0]') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(p[i] -> '$[0]', '$') END) IS NOT DISTINCT FROM (CASE WHEN json_type(t[i] -> '$[0]') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(t[i] -> '$[0]', '$') END))
                )) END AS n_time_mismatches
    FROM arrays
)
SELECT coin_id, ingested_at, n_prices, n_caps, n_volumes, CAST(n_time_mismatches AS BIGINT) AS n_time_mismatches
FROM measured
WHERE n_caps IS NULL OR n_volumes IS NULL
   OR n_caps IS DISTINCT FROM n_prices OR n_volumes IS DISTINCT FROM n_prices
   OR n_time_mismatches > 0
