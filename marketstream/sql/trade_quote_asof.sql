-- Each trade with the latest ticker quote of its symbol at or before the trade time.
WITH t_rec AS (
    SELECT CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
    FROM topic_records
    WHERE topic = 'trade_automation'
),
t AS (
    SELECT
        CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN json_extract_string(j, '$.symbol') END AS symbol,
        CASE WHEN json_type(j, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.price') AS DOUBLE) END AS price,
        CASE WHEN json_type(j, '$.quantity') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.quantity') AS DOUBLE) END AS quantity,
        CASE WHEN json_type(j, '$.trade_time') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.trade_time') AS BIGINT) END AS trade_time,
        CASE WHEN json_type(j, '$.buyer_is_maker') = 'BOOLEAN' THEN CAST(json_extract(j, '$.buyer_is_maker') AS BOOLEAN) END AS buyer_is_maker
    FROM t_rec
),
q_rec AS (
    SELECT CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
    FROM topic_records
    WHERE topic = 'ticker_automation'
),
q AS (
    SELECT
        CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN json_extract_string(j, '$.symbol') END AS symbol,
        CASE WHEN json_type(j, '$.event_time') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.event_time') AS BIGINT) END AS event_time,
        CASE WHEN json_type(j, '$.num_trades') IN ('BIGINT', 'UBIGINT') AND CAST(json_extract(j, '$.num_trades') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract(j, '$.num_trades') AS INTEGER) END AS num_trades,
        CASE WHEN json_type(j, '$.best_bid_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.best_bid_price') AS DOUBLE) END AS best_bid_price,
        CASE WHEN json_type(j, '$.best_ask_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.best_ask_price') AS DOUBLE) END AS best_ask_price
    FROM q_rec
),
best AS (
    SELECT symbol, event_time, num_trades, best_bid_price, best_ask_price,
           row_number() OVER (PARTITION BY symbol, event_time
                              ORDER BY num_trades DESC NULLS LAST, best_bid_price DESC NULLS LAST,
                                       best_ask_price DESC NULLS LAST) AS rn
    FROM q
    WHERE symbol IS NOT NULL AND event_time IS NOT NULL AND best_bid_price IS NOT NULL AND best_ask_price IS NOT NULL
),
trades AS (
    SELECT * FROM t WHERE symbol IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL AND trade_time IS NOT NULL AND buyer_is_maker IS NOT NULL
)
SELECT tr.symbol, tr.trade_time, tr.price, tr.quantity, tr.buyer_is_maker,
       b.event_time AS quote_time, b.best_bid_price AS bid, b.best_ask_price AS ask,
       tr.trade_time - b.event_time AS quote_age_ms
FROM trades tr
ASOF LEFT JOIN (SELECT * FROM best WHERE rn = 1) b
    ON tr.symbol = b.symbol AND tr.trade_time >= b.event_time
