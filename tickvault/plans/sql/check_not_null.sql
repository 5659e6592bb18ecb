WITH catalog_elements AS (
    SELECT ingested_at, payload, unnest(arr) AS e, generate_subscripts(arr, 1) - 1 AS position
    FROM (
        SELECT ingested_at, payload,
               CASE WHEN json_type(CAST(payload AS JSON)) = 'ARRAY'
                    THEN CAST(CAST(payload AS JSON) AS JSON[]) END AS arr
        FROM coins_list_raw
    )
),
catalog_entries AS (
    SELECT CASE WHEN json_type(e -> '$.id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(e -> '$.id', '$') END AS coin_id,
           CASE WHEN json_type(e -> '$.symbol') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(e -> '$.symbol', '$') END AS symbol,
           CASE WHEN json_type(e -> '$.name') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(e -> '$.name', '$') END AS name,
           ingested_at, CAST(position AS BIGINT) AS position, payload
    FROM catalog_elements
),
dim AS (
    SELECT coin_id, symbol, name
    FROM catalog_entries
    QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY ingested_at DESC, position ASC, payload ASC) = 1
),
history_arrays AS (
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
),
latest_row AS (
    SELECT * FROM market_data_raw
    ORDER BY ingested_at DESC, payload DESC
    LIMIT 1
),
snapshot_quotes_elements AS (
    SELECT ingested_at, unnest(arr) AS q, generate_subscripts(arr, 1) - 1 AS position
    FROM (
        SELECT ingested_at,
               CASE WHEN json_type(CAST(payload AS JSON)) = 'ARRAY'
                    THEN CAST(CAST(payload AS JSON) AS JSON[]) END AS arr
        FROM latest_row
    )
),
snapshot_quotes AS (
    SELECT
        CASE WHEN json_type(q -> '$.id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(q -> '$.id', '$') END AS coin_id,
        CASE WHEN json_type(q -> '$.symbol') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(q -> '$.symbol', '$') END AS symbol,
        CASE WHEN json_type(q -> '$.name') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(q -> '$.name', '$') END AS name,
        CAST(CASE WHEN json_type(q -> '$.current_price') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(q -> '$.current_price', '$') END AS DOUBLE) AS current_price,
        CAST(CASE WHEN json_type(q -> '$.market_cap') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(q -> '$.market_cap', '$') END AS DOUBLE) AS market_cap,
        CAST(CASE WHEN json_type(q -> '$.market_cap_rank') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(q -> '$.market_cap_rank', '$') END AS BIGINT) AS market_cap_rank,
        CAST(CASE WHEN json_type(q -> '$.total_volume') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(q -> '$.total_volume', '$') END AS DOUBLE) AS total_volume,
        CAST(CASE WHEN json_type(q -> '$.high_24h') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(q -> '$.high_24h', '$') END AS DOUBLE) AS high_24h,
        CAST(CASE WHEN json_type(q -> '$.low_24h') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(q -> '$.low_24h', '$') END AS DOUBLE) AS low_24h,
        CAST(CASE WHEN json_type(q -> '$.price_change_24h') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(q -> '$.price_change_24h', '$') END AS DOUBLE) AS price_change_24h,
        CAST(CASE WHEN json_type(q -> '$.price_change_percentage_24h') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(q -> '$.price_change_percentage_24h', '$') END AS DOUBLE) AS price_change_percentage_24h,
        CAST(CASE WHEN json_type(q -> '$.circulating_supply') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(q -> '$.circulating_supply', '$') END AS DOUBLE) AS circulating_supply,
        CAST(CASE WHEN json_type(q -> '$.total_supply') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(q -> '$.total_supply', '$') END AS DOUBLE) AS total_supply,
        CAST(CASE WHEN json_type(q -> '$.max_supply') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(q -> '$.max_supply', '$') END AS DOUBLE) AS max_supply,
        CAST(CASE WHEN json_type(q -> '$.ath') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(q -> '$.ath', '$') END AS DOUBLE) AS ath,
        CAST(CASE WHEN json_type(q -> '$.atl') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(q -> '$.atl', '$') END AS DOUBLE) AS atl,
        CAST(CAST(CASE WHEN json_type(q -> '$.last_updated') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(q -> '$.last_updated', '$') END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_updated,
        ingested_at,
        CAST(position AS BIGINT) AS position
    FROM snapshot_quotes_elements
),
candidates AS (
    SELECT coin_id, CAST(price_date AS DATE) AS price_date, price_usd, market_cap_usd, total_volume_usd,
           'historical_backfill' AS source, CAST(2 AS INTEGER) AS priority, price_date AS observed_at,
           ingested_at, position
    FROM history_points
    UNION ALL
    SELECT coin_id, CAST(last_updated AS DATE) AS price_date, current_price AS price_usd,
           market_cap AS market_cap_usd, total_volume AS total_volume_usd,
           'daily_snapshot' AS source, CAST(1 AS INTEGER) AS priority, last_updated AS observed_at,
           ingested_at, position
    FROM snapshot_quotes
),
fact AS (
    SELECT coin_id, price_date, price_usd, market_cap_usd, total_volume_usd
    FROM candidates
    QUALIFY row_number() OVER (PARTITION BY coin_id, price_date ORDER BY priority, observed_at DESC NULLS LAST, ingested_at DESC NULLS LAST, position ASC NULLS LAST, price_usd DESC NULLS LAST, market_cap_usd DESC NULLS LAST, total_volume_usd DESC NULLS LAST) = 1
)
SELECT 'dim_coins' AS model, 'coin_id' AS column_name, count(*) FILTER (WHERE coin_id IS NULL) AS failures FROM dim
UNION ALL
SELECT 'fact_coin_prices', 'coin_id', count(*) FILTER (WHERE coin_id IS NULL) FROM fact
UNION ALL
SELECT 'fact_coin_prices', 'price_date', count(*) FILTER (WHERE price_date IS NULL) FROM fact
UNION ALL
SELECT 'fact_coin_prices', 'price_usd', count(*) FILTER (WHERE price_usd IS NULL) FROM fact
