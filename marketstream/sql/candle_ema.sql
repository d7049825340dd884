-- Twenty-period exponential moving average of the close of finished candles, computed step by step.
WITH RECURSIVE closed AS (
WITH rec AS (
    SELECT CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
    FROM topic_records
    WHERE topic = 'kline1m_automation'
),
d AS (
    SELECT
        CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN json_extract_string(j, '$.symbol') END AS symbol,
        CASE WHEN json_type(j, '$.event_time') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.event_time') AS BIGINT) END AS event_time,
        CASE WHEN json_type(j, '$.start_time') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.start_time') AS BIGINT) END AS start_time,
        CASE WHEN json_type(j, '$.close_time') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.close_time') AS BIGINT) END AS close_time,
        CASE WHEN json_type(j, '$.open') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.open') AS DOUBLE) END AS open,
        CASE WHEN json_type(j, '$.close') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.close') AS DOUBLE) END AS close,
        CASE WHEN json_type(j, '$.high') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.high') AS DOUBLE) END AS high,
        CASE WHEN json_type(j, '$.low') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.low') AS DOUBLE) END AS low,
        CASE WHEN json_type(j, '$.volume') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.volume') AS DOUBLE) END AS volume,
        CASE WHEN json_type(j, '$.num_trades') IN ('BIGINT', 'UBIGINT') AND CAST(json_extract(j, '$.num_trades') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract(j, '$.num_trades') AS INTEGER) END AS num_trades,
        CASE WHEN json_type(j, '$.taker_buy_quote_volume') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.taker_buy_quote_volume') AS DOUBLE) END AS taker_buy_quote_volume,
        CASE WHEN json_type(j, '$.is_closed') = 'BOOLEAN' THEN CAST(json_extract(j, '$.is_closed') AS BOOLEAN) END AS is_closed
    FROM rec
),
e AS (
    SELECT *,
        CASE WHEN open <> 0 THEN (close - open) / open END AS price_change_percent,
        high - low AS volatility,
        strftime(epoch_ms(event_time), '%Y-%m-%dT%H:%M:%S.%gZ') AS event_time_ts,
        strftime(epoch_ms(start_time), '%Y-%m-%dT%H:%M:%S.%gZ') AS start_time_ts,
        strftime(epoch_ms(close_time), '%Y-%m-%dT%H:%M:%S.%gZ') AS close_time_ts
    FROM d
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, start_time ORDER BY event_time DESC NULLS LAST, is_closed DESC NULLS LAST, close_time DESC NULLS LAST, open DESC NULLS LAST, close DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST, num_trades DESC NULLS LAST, taker_buy_quote_volume DESC NULLS LAST, price_change_percent DESC NULLS LAST, volatility DESC NULLS LAST, event_time_ts DESC NULLS LAST, start_time_ts DESC NULLS LAST, close_time_ts DESC NULLS LAST) AS rn
    FROM e
    WHERE symbol IS NOT NULL AND start_time IS NOT NULL AND is_closed
)
SELECT symbol, event_time, start_time, close_time, open, close, high, low, volume, num_trades, taker_buy_quote_volume, is_closed, price_change_percent, volatility, event_time_ts, start_time_ts, close_time_ts
FROM ranked
WHERE rn = 1
),
numbered AS (
    SELECT symbol, start_time, close, row_number() OVER (PARTITION BY symbol ORDER BY start_time) AS n
    FROM closed
    WHERE close IS NOT NULL
),
ema(symbol, n, start_time, close, ema_20) AS (
    SELECT symbol, n, start_time, close, close FROM numbered WHERE n = 1
    UNION ALL
    SELECT x.symbol, x.n, x.start_time, x.close, (2.0 / 21) * x.close + (1 - 2.0 / 21) * e.ema_20
    FROM numbered x JOIN ema e ON x.symbol = e.symbol AND x.n = e.n + 1
)
SELECT symbol, start_time, close, ema_20 FROM ema
