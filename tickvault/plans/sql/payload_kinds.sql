WITH tagged AS (
    SELECT 'coins_list_raw' AS table_name, payload FROM coins_list_raw
    UNION ALL SELECT 'market_data_raw', payload FROM market_data_raw
    UNION ALL SELECT 'historical_prices_raw', payload FROM historical_prices_raw
),
typed AS (
    SELECT table_name, payload, json_type(CAST(payload AS JSON)) AS t FROM tagged
)
SELECT table_name,
       CASE WHEN t = 'ARRAY' THEN 'array' WHEN t = 'OBJECT' THEN 'object' WHEN t = 'VARCHAR' THEN 'string'
            WHEN t = 'BOOLEAN' THEN 'boolean' WHEN t = 'NULL' THEN 'null' ELSE 'number' END AS kind,
       count(*) AS n_rows,
       count(*) FILTER (WHERE (t = 'ARRAY' AND json_array_length(CAST(payload AS JSON)) = 0)
                           OR (t = 'OBJECT' AND cardinality(json_keys(CAST(payload AS JSON))) = 0)) AS n_empty,
       CAST(sum(length(payload)) AS BIGINT) AS n_chars
FROM typed GROUP BY 1, 2
