WITH tagged AS (
    SELECT 'coins_list_raw' AS table_name, * FROM coins_list_raw
    UNION ALL SELECT 'market_data_raw', * FROM market_data_raw
    UNION ALL SELECT 'historical_prices_raw', * FROM historical_prices_raw
),
copies AS (
    SELECT table_name, CAST(ingested_at AS DATE) AS load_date, ingested_at, coin_id, count(*) AS n
    FROM tagged GROUP BY table_name, ingested_at, coin_id, source_endpoint, payload
)
SELECT table_name, load_date, CAST(sum(n) AS BIGINT) AS n_rows, CAST(sum(n - 1) AS BIGINT) AS n_repeats,
       count(DISTINCT coin_id) AS n_distinct_coins,
       CAST(coalesce(sum(n) FILTER (WHERE coin_id IS NULL), 0) AS BIGINT) AS n_null_coin,
       max(ingested_at) AS max_ingested_at
FROM copies GROUP BY table_name, load_date
