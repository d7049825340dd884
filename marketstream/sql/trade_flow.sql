-- Hourly trade flow per symbol from the trade topic's wire records.
WITH rec AS (
    SELECT decode(value) AS j
    FROM topic_records
    WHERE topic = 'trade_automation' AND value IS NOT NULL
),
obj AS (
    SELECT j FROM rec WHERE json_valid(j) AND json_type(j) = 'OBJECT'
),
t AS (
    SELECT
        CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN json_extract_string(j, '$.symbol') END AS symbol,
        CASE WHEN json_type(j, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.price') AS DOUBLE) END AS price,
        CASE WHEN json_type(j, '$.quantity') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.quantity') AS DOUBLE) END AS quantity,
        CASE WHEN json_type(j, '$.trade_time') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.trade_time') AS BIGINT) END AS trade_time,
        CASE WHEN json_type(j, '$.buyer_is_maker') = 'BOOLEAN' THEN CAST(json_extract(j, '$.buyer_is_maker') AS BOOLEAN) END AS buyer_is_maker
    FROM obj
),
g AS (
    SELECT
        symbol,
        trade_time - (((trade_time % 3600000) + 3600000) % 3600000) AS bucket_start,
        CAST(count(*) AS BIGINT) AS n_trades,
        sum(CASE WHEN NOT buyer_is_maker THEN quantity ELSE 0.0 END) AS buy_qty,
        sum(CASE WHEN buyer_is_maker THEN quantity ELSE 0.0 END) AS sell_qty,
        sum(price * quantity) AS notional
    FROM t
    WHERE symbol IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
      AND trade_time IS NOT NULL AND buyer_is_maker IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    symbol, bucket_start, n_trades, buy_qty, sell_qty, buy_qty - sell_qty AS net_qty, notional,
    CASE WHEN buy_qty + sell_qty <> 0 THEN notional / (buy_qty + sell_qty) END AS vwap
FROM g
