-- The ten largest trades by value per symbol and UTC day, ties included.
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
r AS (
    SELECT symbol, strftime(epoch_ms(trade_time), '%Y-%m-%d') AS day, trade_time, price, quantity, buyer_is_maker,
           price * quantity AS trade_value
    FROM t
    WHERE symbol IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
      AND trade_time IS NOT NULL AND buyer_is_maker IS NOT NULL
),
ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY symbol, day ORDER BY trade_value DESC) AS INTEGER) AS rank
    FROM r
)
SELECT symbol, day, rank, trade_time, price, quantity, buyer_is_maker, trade_value
FROM ranked
WHERE rank <= 10
