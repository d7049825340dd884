-- Daily capture of trade frames of the five default pairs inside the first 600 s of the UTC day, validated.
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
selected AS (
    SELECT *,
        CASE WHEN received_at IS NOT NULL THEN epoch_ms(received_at)
             WHEN json_type(j, '$.data.E') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.data.E') AS BIGINT) END AS ms
    FROM envelope
    WHERE is_json AND stream IN ('btcusdt@trade', 'ethusdt@trade', 'bnbusdt@trade', 'solusdt@trade', 'xrpusdt@trade')
),
records AS (
    SELECT
        CASE WHEN json_type(j, '$.data.s') = 'VARCHAR' THEN json_extract_string(j, '$.data.s') END AS symbol,
        CASE WHEN json_type(j, '$.data.p') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.p') AS DOUBLE) WHEN json_type(j, '$.data.p') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.p')) AS DOUBLE) END AS price,
        CASE WHEN json_type(j, '$.data.q') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.q') AS DOUBLE) WHEN json_type(j, '$.data.q') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.q')) AS DOUBLE) END AS quantity,
        CASE WHEN json_type(j, '$.data.T') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.data.T') AS BIGINT) END AS trade_time,
        CASE WHEN json_type(j, '$.data.m') = 'BOOLEAN' THEN CAST(json_extract(j, '$.data.m') AS BOOLEAN) END AS buyer_is_maker
    FROM selected
    WHERE ms IS NOT NULL AND ((ms % 86400000) + 86400000) % 86400000 < 600000 AND has_data
)
SELECT symbol, price, quantity, trade_time, buyer_is_maker
FROM records
WHERE symbol IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL AND trade_time IS NOT NULL AND buyer_is_maker IS NOT NULL
