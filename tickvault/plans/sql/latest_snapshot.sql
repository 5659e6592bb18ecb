WITH latest_row AS (
    SELECT * FROM market_data_raw
    ORDER BY ingested_at DESC, payload DESC
    LIMIT 1
)
SELECT ingested_at, source_endpoint, payload,
       CASE WHEN json_type(CAST(payload AS JSON)) = 'ARRAY'
            THEN CAST(json_array_length(CAST(payload AS JSON)) AS BIGINT) END AS n_elements
FROM latest_row
