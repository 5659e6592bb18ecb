WITH elements AS (
    SELECT unnest(arr) AS q
    FROM (
        SELECT CASE WHEN json_type(CAST(payload AS JSON)) = 'ARRAY'
                    THEN CAST(CAST(payload AS JSON) AS JSON[]) END AS arr
        FROM market_data_raw
    )
),
objects AS (SELECT q FROM elements WHERE json_type(q) = 'OBJECT')
SELECT 'id' AS field, count(*) AS n_elements,
       count(*) FILTER (WHERE json_type(q, '$.id') IS NULL) AS n_missing,
       count(*) FILTER (WHERE json_type(q, '$.id') = 'NULL') AS n_null,
       count(*) FILTER (WHERE json_type(q, '$.id') = 'VARCHAR') AS n_string,
       count(*) FILTER (WHERE json_type(q, '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) AS n_number,
       count(*) FILTER (WHERE json_type(q, '$.id') IN ('OBJECT', 'ARRAY', 'BOOLEAN')) AS n_other
FROM objects
UNION ALL
SELECT 'symbol' AS field, count(*) AS n_elements,
       count(*) FILTER (WHERE json_type(q, '$.symbol') IS NULL) AS n_missing,
       count(*) FILTER (WHERE json_type(q, '$.symbol') = 'NULL') AS n_null,
       count(*) FILTER (WHERE json_type(q, '$.symbol') = 'VARCHAR') AS n_string,
       count(*) FILTER (WHERE json_type(q, '$.symbol') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) AS n_number,
       count(*) FILTER (WHERE json_type(q, '$.symbol') IN ('OBJECT', 'ARRAY', 'BOOLEAN')) AS n_other
FROM objects
UNION ALL
SELECT 'name' AS field, count(*) AS n_elements,
       count(*) FILTER (WHERE json_type(q, '$.name') IS NULL) AS n_missing,
       count(*) FILTER (WHERE json_type(q, '$.name') = 'NULL') AS n_null,
       count(*) FILTER (WHERE json_type(q, '$.name') = 'VARCHAR') AS n_string,
       count(*) FILTER (WHERE json_type(q, '$.name') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) AS n_number,
       count(*) FILTER (WHERE json_type(q, '$.name') IN ('OBJECT', 'ARRAY', 'BOOLEAN')) AS n_other
FROM objects
UNION ALL
SELECT 'current_price' AS field, count(*) AS n_elements,
       count(*) FILTER (WHERE json_type(q, '$.current_price') IS NULL) AS n_missing,
       count(*) FILTER (WHERE json_type(q, '$.current_price') = 'NULL') AS n_null,
       count(*) FILTER (WHERE json_type(q, '$.current_price') = 'VARCHAR') AS n_string,
       count(*) FILTER (WHERE json_type(q, '$.current_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) AS n_number,
       count(*) FILTER (WHERE json_type(q, '$.current_price') IN ('OBJECT', 'ARRAY', 'BOOLEAN')) AS n_other
FROM objects
UNION ALL
SELECT 'market_cap' AS field, count(*) AS n_elements,
       count(*) FILTER (WHERE json_type(q, '$.market_cap') IS NULL) AS n_missing,
       count(*) FILTER (WHERE json_type(q, '$.market_cap') = 'NULL') AS n_null,
       count(*) FILTER (WHERE json_type(q, '$.market_cap') = 'VARCHAR') AS n_string,
       count(*) FILTER (WHERE json_type(q, '$.market_cap') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) AS n_number,
       count(*) FILTER (WHERE json_type(q, '$.market_cap') IN ('OBJECT', 'ARRAY', 'BOOLEAN')) AS n_other
FROM objects
UNION ALL
SELECT 'market_cap_rank' AS field, count(*) AS n_elements,
       count(*) FILTER (WHERE json_type(q, '$.market_cap_rank') IS NULL) AS n_missing,
       count(*) FILTER (WHERE json_type(q, '$.market_cap_rank') = 'NULL') AS n_null,
       count(*) FILTER (WHERE json_type(q, '$.market_cap_rank') = 'VARCHAR') AS n_string,
       count(*) FILTER (WHERE json_type(q, '$.market_cap_rank') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) AS n_number,
       count(*) FILTER (WHERE json_type(q, '$.market_cap_rank') IN ('OBJECT', 'ARRAY', 'BOOLEAN')) AS n_other
FROM objects
UNION ALL
SELECT 'total_volume' AS field, count(*) AS n_elements,
       count(*) FILTER (WHERE json_type(q, '$.total_volume') IS NULL) AS n_missing,
       count(*) FILTER (WHERE json_type(q, '$.total_volume') = 'NULL') AS n_null,
       count(*) FILTER (WHERE json_type(q, '$.total_volume') = 'VARCHAR') AS n_string,
       count(*) FILTER (WHERE json_type(q, '$.total_volume') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) AS n_number,
       count(*) FILTER (WHERE json_type(q, '$.total_volume') IN ('OBJECT', 'ARRAY', 'BOOLEAN')) AS n_other
FROM objects
UNION ALL
SELECT 'high_24h' AS field, count(*) AS n_elements,
       count(*) FILTER (WHERE json_type(q, '$.high_24h') IS NULL) AS n_missing,
       count(*) FILTER (WHERE json_type(q, '$.high_24h') = 'NULL') AS n_null,
       count(*) FILTER (WHERE json_type(q, '$.high_24h') = 'VARCHAR') AS n_string,
       count(*) FILTER (WHERE json_type(q, '$.high_24h') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) AS n_number,
       count(*) FILTER (WHERE json_type(q, '$.high_24h') IN ('OBJECT', 'ARRAY', 'BOOLEAN')) AS n_other
FROM objects
UNION ALL
SELECT 'low_24h' AS field, count(*) AS n_elements,
       count(*) FILTER (WHERE json_type(q, '$.low_24h') IS NULL) AS n_missing,
       count(*) FILTER (WHERE json_type(q, '$.low_24h') = 'NULL') AS n_null,
       count(*) FILTER (WHERE json_type(q, '$.low_24h') = 'VARCHAR') AS n_string,
       count(*) FILTER (WHERE json_type(q, '$.low_24h') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) AS n_number,
       count(*) FILTER (WHERE json_type(q, '$.low_24h') IN ('OBJECT', 'ARRAY', 'BOOLEAN')) AS n_other
FROM objects
UNION ALL
SELECT 'price_change_24h' AS field, count(*) AS n_elements,
       count(*) FILTER (WHERE json_type(q, '$.price_change_24h') IS NULL) AS n_missing,
       count(*) FILTER (WHERE json_type(q, '$.price_change_24h') = 'NULL') AS n_null,
       count(*) FILTER (WHERE json_type(q, '$.price_change_24h') = 'VARCHAR') AS n_string,
       count(*) FILTER (WHERE json_type(q, '$.price_change_24h') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) AS n_number,
       count(*) FILTER (WHERE json_type(q, '$.price_change_24h') IN ('OBJECT', 'ARRAY', 'BOOLEAN')) AS n_other
FROM objects
UNION ALL
SELECT 'price_change_percentage_24h' AS field, count(*) AS n_elements,
       count(*) FILTER (WHERE json_type(q, '$.price_change_percentage_24h') IS NULL) AS n_missing,
       count(*) FILTER (WHERE json_type(q, '$.price_change_percentage_24h') = 'NULL') AS n_null,
       count(*) FILTER (WHERE json_type(q, '$.price_change_percentage_24h') = 'VARCHAR') AS n_string,
       count(*) FILTER (WHERE json_type(q, '$.price_change_percentage_24h') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) AS n_number,
       count(*) FILTER (WHERE json_type(q, '$.price_change_percentage_24h') IN ('OBJECT', 'ARRAY', 'BOOLEAN')) AS n_other
FROM objects
UNION ALL
SELECT 'circulating_supply' AS field, count(*) AS n_elements,
       count(*) FILTER (WHERE json_type(q, '$.circulating_supply') IS NULL) AS n_missing,
       count(*) FILTER (WHERE json_type(q, '$.circulating_supply') = 'NULL') AS n_null,
       count(*) FILTER (WHERE json_type(q, '$.circulating_supply') = 'VARCHAR') AS n_string,
       count(*) FILTER (WHERE json_type(q, '$.circulating_supply') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) AS n_number,
       count(*) FILTER (WHERE json_type(q, '$.circulating_supply') IN ('OBJECT', 'ARRAY', 'BOOLEAN')) AS n_other
FROM objects
UNION ALL
SELECT 'total_supply' AS field, count(*) AS n_elements,
       count(*) FILTER (WHERE json_type(q, '$.total_supply') IS NULL) AS n_missing,
       count(*) FILTER (WHERE json_type(q, '$.total_supply') = 'NULL') AS n_null,
       count(*) FILTER (WHERE json_type(q, '$.total_supply') = 'VARCHAR') AS n_string,
       count(*) FILTER (WHERE json_type(q, '$.total_supply') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) AS n_number,
       count(*) FILTER (WHERE json_type(q, '$.total_supply') IN ('OBJECT', 'ARRAY', 'BOOLEAN')) AS n_other
FROM objects
UNION ALL
SELECT 'max_supply' AS field, count(*) AS n_elements,
       count(*) FILTER (WHERE json_type(q, '$.max_supply') IS NULL) AS n_missing,
       count(*) FILTER (WHERE json_type(q, '$.max_supply') = 'NULL') AS n_null,
       count(*) FILTER (WHERE json_type(q, '$.max_supply') = 'VARCHAR') AS n_string,
       count(*) FILTER (WHERE json_type(q, '$.max_supply') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) AS n_number,
       count(*) FILTER (WHERE json_type(q, '$.max_supply') IN ('OBJECT', 'ARRAY', 'BOOLEAN')) AS n_other
FROM objects
UNION ALL
SELECT 'ath' AS field, count(*) AS n_elements,
       count(*) FILTER (WHERE json_type(q, '$.ath') IS NULL) AS n_missing,
       count(*) FILTER (WHERE json_type(q, '$.ath') = 'NULL') AS n_null,
       count(*) FILTER (WHERE json_type(q, '$.ath') = 'VARCHAR') AS n_string,
       count(*) FILTER (WHERE json_type(q, '$.ath') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) AS n_number,
       count(*) FILTER (WHERE json_type(q, '$.ath') IN ('OBJECT', 'ARRAY', 'BOOLEAN')) AS n_other
FROM objects
UNION ALL
SELECT 'atl' AS field, count(*) AS n_elements,
       count(*) FILTER (WHERE json_type(q, '$.atl') IS NULL) AS n_missing,
       count(*) FILTER (WHERE json_type(q, '$.atl') = 'NULL') AS n_null,
       count(*) FILTER (WHERE json_type(q, '$.atl') = 'VARCHAR') AS n_string,
       count(*) FILTER (WHERE json_type(q, '$.atl') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) AS n_number,
       count(*) FILTER (WHERE json_type(q, '$.atl') IN ('OBJECT', 'ARRAY', 'BOOLEAN')) AS n_other
FROM objects
UNION ALL
SELECT 'last_updated' AS field, count(*) AS n_elements,
       count(*) FILTER (WHERE json_type(q, '$.last_updated') IS NULL) AS n_missing,
       count(*) FILTER (WHERE json_type(q, '$.last_updated') = 'NULL') AS n_null,
       count(*) FILTER (WHERE json_type(q, '$.last_updated') = 'VARCHAR') AS n_string,
       count(*) FILTER (WHERE json_type(q, '$.last_updated') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) AS n_number,
       count(*) FILTER (WHERE json_type(q, '$.last_updated') IN ('OBJECT', 'ARRAY', 'BOOLEAN')) AS n_other
FROM objects
