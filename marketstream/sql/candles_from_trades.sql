-- One-minute OHLCV candles per symbol built from trade records.
WITH rec AS (
    SELECT "partition", "offset", CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
    FROM topic_records
    WHERE topic = 'trade_automation'
),
d AS (
    SELECT
        "partition", "offset", CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN json_extract_string(j, '$.symbol') END AS symbol,
        CASE WHEN json_type(j, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.price') AS DOUBLE) END AS price,
        CASE WHEN json_type(j, '$.quantity') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.quantity') AS DOUBLE) END AS quantity,
        CASE WHEN json_type(j, '$.trade_time') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.trade_time') AS BIGINT) END AS trade_time,
        CASE WHEN json_type(j, '$.buyer_is_maker') = 'BOOLEAN' THEN CAST(json_extract(j, '$.buyer_is_maker') AS BOOLEAN) END AS buyer_is_maker
    FROM rec
)
SELECT
    symbol,
    trade_time - (((trade_time % 60000) + 60000) % 60000) AS start_time,
    first(price ORDER BY trade_time, "partition", "offset") AS open,
    max(price) AS high,
    min(price) AS low,
    last(price ORDER BY trade_time, "partition", "offset") AS close,
    sum(quantity) AS volume,
    sum(price * quantity) AS quote_volume,
    sum(CASE WHEN NOT buyer_is_maker THEN quantity ELSE 0.0 END) AS taker_buy_volume,
    CAST(count(*) AS BIGINT) AS n_trades
FROM d
WHERE symbol IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
  AND trade_time IS NOT NULL AND buyer_is_maker IS NOT NULL
GROUP BY 1, 2
