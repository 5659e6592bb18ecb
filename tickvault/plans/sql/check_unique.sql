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
)
SELECT coin_id, count(*) AS n_records FROM dim WHERE coin_id IS NOT NULL
GROUP BY coin_id HAVING count(*) > 1
