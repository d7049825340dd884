-- Traded quantity per symbol, UTC day and price level of one hundred ticks.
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
listed AS (
    SELECT t.*, CAST(CAST(p.tick_size AS VARCHAR) AS DECIMAL(38, 12)) * 100 AS step
    FROM t JOIN pairs p ON p.symbol = t.symbol
    WHERE t.price IS NOT NULL AND t.quantity IS NOT NULL AND t.trade_time IS NOT NULL AND t.buyer_is_maker IS NOT NULL
),
leveled AS (
    SELECT symbol, strftime(epoch_ms(trade_time), '%Y-%m-%d') AS day,
           CAST(CAST(CAST(price AS VARCHAR) AS DECIMAL(38, 12))
                - ((CAST(CAST(price AS VARCHAR) AS DECIMAL(38, 12)) % step) + step) % step AS DOUBLE) AS level,
           quantity, buyer_is_maker
    FROM listed
    WHERE step > 0
)
SELECT symbol, day, level,
       CAST(count(*) AS BIGINT) AS n_trades,
       sum(quantity) AS qty,
       sum(CASE WHEN NOT buyer_is_maker THEN quantity ELSE 0.0 END) AS buy_qty,
       sum(CASE WHEN buyer_is_maker THEN quantity ELSE 0.0 END) AS sell_qty
FROM leveled
GROUP BY 1, 2, 3
