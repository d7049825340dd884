-- Hourly trade flow from raw trade frames of the five default pairs inside the daily capture window.
WITH obj AS (
    SELECT received_at, value
    FROM ws_frames
    WHERE json_valid(value) AND json_type(value) = 'OBJECT'
      AND json_type(value, '$.stream') = 'VARCHAR'
      AND json_extract_string(value, '$.stream') IN
          ('btcusdt@trade', 'ethusdt@trade', 'bnbusdt@trade', 'solusdt@trade', 'xrpusdt@trade')
      AND json_type(value, '$.data') = 'OBJECT'
),
t AS (
    SELECT
        CASE WHEN received_at IS NOT NULL THEN epoch_ms(received_at)
             WHEN json_type(value, '$.data.E') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(value, '$.data.E') AS BIGINT) END AS ms,
        CASE WHEN json_type(value, '$.data.s') = 'VARCHAR' THEN json_extract_string(value, '$.data.s') END AS symbol,
        CASE WHEN json_type(value, '$.data.p') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(value, '$.data.p') AS DOUBLE)
             WHEN json_type(value, '$.data.p') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(value, '$.data.p')) AS DOUBLE) END AS price,
        CASE WHEN json_type(value, '$.data.q') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(value, '$.data.q') AS DOUBLE)
             WHEN json_type(value, '$.data.q') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(value, '$.data.q')) AS DOUBLE) END AS quantity,
        CASE WHEN json_type(value, '$.data.T') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(value, '$.data.T') AS BIGINT) END AS trade_time,
        CASE WHEN json_type(value, '$.data.m') = 'BOOLEAN' THEN CAST(json_extract(value, '$.data.m') AS BOOLEAN) END AS buyer_is_maker
    FROM obj
),
kept AS (
    SELECT * FROM t
    WHERE ms IS NOT NULL AND ((ms % 86400000) + 86400000) % 86400000 < 600000
      AND symbol IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
      AND trade_time IS NOT NULL AND buyer_is_maker IS NOT NULL
),
g AS (
    SELECT symbol,
        trade_time - (((trade_time % 3600000) + 3600000) % 3600000) AS bucket_start,
        CAST(count(*) AS BIGINT) AS n_trades,
        sum(CASE WHEN NOT buyer_is_maker THEN quantity ELSE 0.0 END) AS buy_qty,
        sum(CASE WHEN buyer_is_maker THEN quantity ELSE 0.0 END) AS sell_qty,
        sum(price * quantity) AS notional
    FROM kept
    GROUP BY 1, 2
)
SELECT symbol, bucket_start, n_trades, buy_qty, sell_qty, buy_qty - sell_qty AS net_qty, notional,
       CASE WHEN buy_qty + sell_qty <> 0 THEN notional / (buy_qty + sell_qty) END AS vwap
FROM g
