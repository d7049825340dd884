-- Daily capture of kline_1m frames of the five default pairs inside the first 600 s of the UTC day, validated.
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
    WHERE is_json AND stream IN ('btcusdt@kline_1m', 'ethusdt@kline_1m', 'bnbusdt@kline_1m', 'solusdt@kline_1m', 'xrpusdt@kline_1m')
),
records AS (
    SELECT
        CASE WHEN json_type(j, '$.data.s') = 'VARCHAR' THEN json_extract_string(j, '$.data.s') END AS symbol,
        CASE WHEN json_type(j, '$.data.E') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.data.E') AS BIGINT) END AS event_time,
        CASE WHEN json_type(j, '$.data.k.t') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.data.k.t') AS BIGINT) END AS start_time,
        CASE WHEN json_type(j, '$.data.k.T') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.data.k.T') AS BIGINT) END AS close_time,
        CASE WHEN json_type(j, '$.data.k.o') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.k.o') AS DOUBLE) WHEN json_type(j, '$.data.k.o') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.k.o')) AS DOUBLE) END AS open,
        CASE WHEN json_type(j, '$.data.k.c') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.k.c') AS DOUBLE) WHEN json_type(j, '$.data.k.c') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.k.c')) AS DOUBLE) END AS close,
        CASE WHEN json_type(j, '$.data.k.h') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.k.h') AS DOUBLE) WHEN json_type(j, '$.data.k.h') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.k.h')) AS DOUBLE) END AS high,
        CASE WHEN json_type(j, '$.data.k.l') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.k.l') AS DOUBLE) WHEN json_type(j, '$.data.k.l') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.k.l')) AS DOUBLE) END AS low,
        CASE WHEN json_type(j, '$.data.k.v') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.k.v') AS DOUBLE) WHEN json_type(j, '$.data.k.v') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.k.v')) AS DOUBLE) END AS volume,
        CASE WHEN json_type(j, '$.data.k.n') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.data.k.n') AS INTEGER) END AS num_trades,
        CASE WHEN json_type(j, '$.data.k.Q') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.k.Q') AS DOUBLE) WHEN json_type(j, '$.data.k.Q') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.k.Q')) AS DOUBLE) END AS taker_buy_quote_volume,
        CASE WHEN json_type(j, '$.data.k.x') = 'BOOLEAN' THEN CAST(json_extract(j, '$.data.k.x') AS BOOLEAN) END AS is_closed
    FROM selected
    WHERE ms IS NOT NULL AND ((ms % 86400000) + 86400000) % 86400000 < 600000 AND has_data
)
SELECT symbol, event_time, start_time, close_time, open, close, high, low, volume, num_trades, taker_buy_quote_volume, is_closed
FROM records
WHERE symbol IS NOT NULL AND event_time IS NOT NULL AND start_time IS NOT NULL AND close_time IS NOT NULL AND open IS NOT NULL AND close IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND volume IS NOT NULL AND num_trades IS NOT NULL AND taker_buy_quote_volume IS NOT NULL AND is_closed IS NOT NULL
