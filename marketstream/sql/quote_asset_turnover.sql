-- Daily traded notional per quote asset, trades joined to the listed pairs.
WITH rec AS (
    SELECT CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
    FROM topic_records
    WHERE topic = 'trade_automation'
),
d AS (
    SELECT
        CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN json_extract_string(j, '$.symbol') END AS symbol,
        CASE WHEN json_type(j, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.price') AS DOUBLE) END AS price,
        CASE WHEN json_type(j, '$.quantity') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.quantity') AS DOUBLE) END AS quantity,
        CASE WHEN json_type(j, '$.trade_time') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.trade_time') AS BIGINT) END AS trade_time,
        CASE WHEN json_type(j, '$.buyer_is_maker') = 'BOOLEAN' THEN CAST(json_extract(j, '$.buyer_is_maker') AS BOOLEAN) END AS buyer_is_maker
    FROM rec
)
SELECT
    p.quote_asset,
    strftime(epoch_ms(d.trade_time), '%Y-%m-%d') AS day,
    CAST(count(*) AS BIGINT) AS n_trades,
    sum(d.price * d.quantity) AS notional,
    CAST(count(DISTINCT d.symbol) AS BIGINT) AS n_symbols
FROM d
JOIN pairs p ON p.symbol = d.symbol
WHERE d.price IS NOT NULL AND d.quantity IS NOT NULL AND d.trade_time IS NOT NULL AND d.buyer_is_maker IS NOT NULL
GROUP BY 1, 2
