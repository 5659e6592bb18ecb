WITH quotes_elements AS (
    SELECT ingested_at, unnest(arr) AS q, generate_subscripts(arr, 1) - 1 AS position
    FROM (
        SELECT ingested_at,
               CASE WHEN json_type(CAST(payload AS JSON)) = 'ARRAY'
                    THEN CAST(CAST(payload AS JSON) AS JSON[]) END AS arr
        FROM market_data_raw
    )
),
quotes AS (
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
    FROM quotes_elements
)
SELECT coin_id, symbol, name, current_price, market_cap, market_cap_rank, total_volume, last_updated, ingested_at,
       count(*) OVER (PARTITION BY coin_id) AS n_quotes
FROM quotes
WHERE coin_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY last_updated DESC NULLS LAST,
        ingested_at DESC NULLS LAST, position ASC, current_price DESC NULLS LAST) = 1
