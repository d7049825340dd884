-- Raw trade frames projected onto the flat trade record.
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
        CASE WHEN json_type(j, '$.data.s') = 'VARCHAR' THEN json_extract_string(j, '$.data.s') END AS symbol,
        CASE WHEN json_type(j, '$.data.p') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.p') AS DOUBLE) WHEN json_type(j, '$.data.p') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.p')) AS DOUBLE) END AS price,
        CASE WHEN json_type(j, '$.data.q') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.q') AS DOUBLE) WHEN json_type(j, '$.data.q') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.q')) AS DOUBLE) END AS quantity,
        CASE WHEN json_type(j, '$.data.T') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.data.T') AS BIGINT) END AS trade_time,
        CASE WHEN json_type(j, '$.data.m') = 'BOOLEAN' THEN CAST(json_extract(j, '$.data.m') AS BOOLEAN) END AS buyer_is_maker
FROM envelope
WHERE is_json AND channel = 'trade'
