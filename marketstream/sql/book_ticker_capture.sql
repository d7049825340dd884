-- Daily capture of bookTicker frames of the five default pairs inside the first 600 s of the UTC day, validated.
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
    WHERE is_json AND stream IN ('btcusdt@bookTicker', 'ethusdt@bookTicker', 'bnbusdt@bookTicker', 'solusdt@bookTicker', 'xrpusdt@bookTicker')
),
records AS (
    SELECT
        CASE WHEN json_type(j, '$.data.u') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.data.u') AS BIGINT) END AS update_id,
        CASE WHEN json_type(j, '$.data.s') = 'VARCHAR' THEN json_extract_string(j, '$.data.s') END AS symbol,
        CASE WHEN json_type(j, '$.data.b') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.b') AS DOUBLE) WHEN json_type(j, '$.data.b') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.b')) AS DOUBLE) END AS best_bid_price,
        CASE WHEN json_type(j, '$.data.B') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.B') AS DOUBLE) WHEN json_type(j, '$.data.B') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.B')) AS DOUBLE) END AS best_bid_qty,
        CASE WHEN json_type(j, '$.data.a') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.a') AS DOUBLE) WHEN json_type(j, '$.data.a') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.a')) AS DOUBLE) END AS best_ask_price,
        CASE WHEN json_type(j, '$.data.A') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.A') AS DOUBLE) WHEN json_type(j, '$.data.A') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.A')) AS DOUBLE) END AS best_ask_qty
    FROM selected
    WHERE ms IS NOT NULL AND ((ms % 86400000) + 86400000) % 86400000 < 600000 AND has_data
)
SELECT update_id, symbol, best_bid_price, best_bid_qty, best_ask_price, best_ask_qty
FROM records
WHERE update_id IS NOT NULL AND symbol IS NOT NULL AND best_bid_price IS NOT NULL AND best_bid_qty IS NOT NULL AND best_ask_price IS NOT NULL AND best_ask_qty IS NOT NULL
