-- Moving-average strategies on each symbol's whole run of finished candles.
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
),
c AS (
    SELECT symbol, open, close, CAST(CAST(close AS VARCHAR) AS DECIMAL(24, 12)) AS exact,
        row_number() OVER (PARTITION BY symbol ORDER BY start_time) AS i
    FROM ranked
    WHERE rn = 1 AND open > 0 AND close > 0
),
means AS (
    SELECT *,
        sum(exact) OVER (PARTITION BY symbol ORDER BY i ROWS 4 PRECEDING) AS s5,
        sum(exact) OVER (PARTITION BY symbol ORDER BY i ROWS 9 PRECEDING) AS s10,
        sum(exact) OVER (PARTITION BY symbol ORDER BY i ROWS 19 PRECEDING) AS s20,
        sum(exact) OVER (PARTITION BY symbol ORDER BY i ROWS 49 PRECEDING) AS s50
    FROM c
),
wanted AS (
    SELECT symbol, i, open, close, 5 AS fast, 10 AS slow, i >= 10 AND s5 * 2 > s10 AS wants FROM means
    UNION ALL SELECT symbol, i, open, close, 5, 20, i >= 20 AND s5 * 4 > s20 FROM means
    UNION ALL SELECT symbol, i, open, close, 5, 50, i >= 50 AND s5 * 10 > s50 FROM means
    UNION ALL SELECT symbol, i, open, close, 10, 20, i >= 20 AND s10 * 2 > s20 FROM means
    UNION ALL SELECT symbol, i, open, close, 10, 50, i >= 50 AND s10 * 5 > s50 FROM means
    UNION ALL SELECT symbol, i, open, close, 20, 50, i >= 50 AND s20 * 5 > s50 * 2 FROM means
),
held AS (
    SELECT *, coalesce(lag(wants, 1) OVER w, false) AS now_in, coalesce(lag(wants, 2) OVER w, false) AS was_in, lag(close) OVER w AS before
    FROM wanted
    WINDOW w AS (PARTITION BY symbol, fast, slow ORDER BY i)
),
worth AS (
    SELECT *, product(CASE
            WHEN now_in AND was_in THEN close / before
            WHEN now_in THEN 0.999 * close / open
            WHEN was_in THEN 0.999 * open / before
            ELSE 1 END) OVER (PARTITION BY symbol, fast, slow ORDER BY i) AS value
    FROM held
),
peaks AS (
    SELECT *, greatest(1, max(value) OVER (PARTITION BY symbol, fast, slow ORDER BY i)) AS peak FROM worth
)
SELECT symbol, fast, slow, count(*) FILTER (now_in <> was_in) AS n_moves, max_by(value, i) AS final_value,
    max_by(close, i) / min_by(open, i) AS hold_value, max(1 - value / peak) AS max_drawdown
FROM peaks
GROUP BY symbol, fast, slow
