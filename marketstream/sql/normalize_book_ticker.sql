-- Raw bookTicker frames projected onto the flat book-ticker record.
WITH env AS (
    SELECT
        conn_id, received_at, value,
        CASE WHEN json_valid(value) THEN value END AS j
    FROM ws_frames
),
env1 AS (
    SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS is_json FROM env
),
env2 AS (
    SELECT *,
        CASE WHEN is_json AND json_type(j, '$.stream') = 'VARCHAR' THEN json_extract_string(j, '$.stream') END AS stream,
        coalesce(is_json AND json_type(j, '$.data') = 'OBJECT', false) AS has_data,
        CASE WHEN is_json AND json_type(j, '$.data.s') = 'VARCHAR' THEN json_extract_string(j, '$.data.s') END AS data_symbol
    FROM env1
),
envelope AS (
    SELECT *,
        CASE WHEN strpos(stream, '@') > 0 THEN regexp_extract(stream, '@([^@]*)$', 1) END AS channel,
        CASE WHEN strpos(stream, '@') > 0 THEN regexp_extract(stream, '^(.*)@[^@]*$', 1) END AS stream_symbol
    FROM env2
)
SELECT
        CASE WHEN json_type(j, '$.data.u') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.data.u') AS BIGINT) END AS update_id,
        CASE WHEN json_type(j, '$.data.s') = 'VARCHAR' THEN json_extract_string(j, '$.data.s') END AS symbol,
        CASE WHEN json_type(j, '$.data.b') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.b') AS DOUBLE) WHEN json_type(j, '$.data.b') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.b')) AS DOUBLE) END AS best_bid_price,
        CASE WHEN json_type(j, '$.data.B') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.B') AS DOUBLE) WHEN json_type(j, '$.data.B') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.B')) AS DOUBLE) END AS best_bid_qty,
        CASE WHEN json_type(j, '$.data.a') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.a') AS DOUBLE) WHEN json_type(j, '$.data.a') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.a')) AS DOUBLE) END AS best_ask_price,
        CASE WHEN json_type(j, '$.data.A') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.A') AS DOUBLE) WHEN json_type(j, '$.data.A') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.A')) AS DOUBLE) END AS best_ask_qty
FROM envelope
WHERE is_json AND channel = 'bookTicker'
