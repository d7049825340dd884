-- Price and quantity of raw trade frames as numbers, next to their JSON text.
WITH frames AS (
    SELECT conn_id, received_at, value, CASE WHEN json_valid(value) THEN value END AS j
    FROM ws_frames
),
envelope AS (
    SELECT *,
        coalesce(json_type(j) = 'OBJECT', false) AS is_json,
        CASE WHEN json_type(j, '$.stream') = 'VARCHAR' THEN json_extract_string(j, '$.stream') END AS stream,
        coalesce(json_type(j, '$.data') = 'OBJECT', false) AS has_data
    FROM frames
),
trades AS (
    SELECT j FROM envelope
    WHERE is_json AND strpos(stream, '@') > 0 AND regexp_extract(stream, '@([^@]*)$', 1) = 'trade'
)
SELECT
    CASE WHEN json_type(j, '$.data.p') = 'VARCHAR' THEN json_extract_string(j, '$.data.p')
         WHEN json_type(j, '$.data.p') <> 'NULL' THEN CAST(json_extract(j, '$.data.p') AS VARCHAR) END AS p_text,
    CASE WHEN json_type(j, '$.data.q') = 'VARCHAR' THEN json_extract_string(j, '$.data.q')
         WHEN json_type(j, '$.data.q') <> 'NULL' THEN CAST(json_extract(j, '$.data.q') AS VARCHAR) END AS q_text,
    CASE WHEN json_type(j, '$.data.p') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.p') AS DOUBLE) WHEN json_type(j, '$.data.p') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.p')) AS DOUBLE) END AS price,
    CASE WHEN json_type(j, '$.data.q') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.q') AS DOUBLE) WHEN json_type(j, '$.data.q') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.q')) AS DOUBLE) END AS quantity
FROM trades
