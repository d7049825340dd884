-- Daily correlation of one-minute candle returns for every pair of symbols.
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
    SELECT *, CASE WHEN open <> 0 THEN (close - open) / open END AS price_change_percent, high - low AS volatility
    FROM d
    WHERE symbol IS NOT NULL AND start_time IS NOT NULL AND is_closed
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, start_time ORDER BY event_time DESC NULLS LAST, close_time DESC NULLS LAST, open DESC NULLS LAST, close DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST, num_trades DESC NULLS LAST, taker_buy_quote_volume DESC NULLS LAST, price_change_percent DESC NULLS LAST, volatility DESC NULLS LAST) AS rn FROM e
),
closed AS (
    SELECT * FROM ranked WHERE rn = 1
),
r AS (
    SELECT symbol, start_time, strftime(epoch_ms(start_time), '%Y-%m-%d') AS day, price_change_percent AS r
    FROM closed
    WHERE price_change_percent IS NOT NULL
),
present AS (
    SELECT DISTINCT day, symbol FROM r
),
pairs AS (
    SELECT a.day, a.symbol AS symbol_a, b.symbol AS symbol_b
    FROM present a JOIN present b ON a.day = b.day AND a.symbol < b.symbol
),
matched AS (
    SELECT a.day, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n,
           corr(a.r, b.r) AS c, var_pop(a.r) AS va, var_pop(b.r) AS vb
    FROM r a JOIN r b ON a.day = b.day AND a.start_time = b.start_time AND a.symbol < b.symbol
    GROUP BY 1, 2, 3
)
SELECT p.day, p.symbol_a, p.symbol_b, CAST(coalesce(m.n, 0) AS BIGINT) AS n_minutes,
       CASE WHEN m.n >= 2 AND m.va > 0 AND m.vb > 0 THEN m.c END AS corr
FROM pairs p
LEFT JOIN matched m ON m.day = p.day AND m.symbol_a = p.symbol_a AND m.symbol_b = p.symbol_b
