-- Trades whose price, quantity or value breaks the pair's tick size, step size or minimum notional.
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
    SELECT t.symbol, t.trade_time, t.price, t.quantity,
           CAST(CAST(t.price AS VARCHAR) AS DECIMAL(38, 12)) AS p_dec,
           CAST(CAST(t.quantity AS VARCHAR) AS DECIMAL(38, 12)) AS q_dec,
           CAST(CAST(p.tick_size AS VARCHAR) AS DECIMAL(38, 12)) AS tick,
           CAST(CAST(p.step_size AS VARCHAR) AS DECIMAL(38, 12)) AS step,
           p.min_notional
    FROM t JOIN pairs p ON p.symbol = t.symbol
    WHERE t.price IS NOT NULL AND t.quantity IS NOT NULL AND t.trade_time IS NOT NULL AND t.buyer_is_maker IS NOT NULL
),
flagged AS (
    SELECT symbol, trade_time, price, quantity,
           coalesce(tick > 0 AND p_dec % tick <> 0, false) AS bad_tick,
           coalesce(step > 0 AND q_dec % step <> 0, false) AS bad_step,
           price * quantity < min_notional AS below_min_notional
    FROM listed
)
SELECT * FROM flagged WHERE bad_tick OR bad_step OR below_min_notional
