-- Every record of the trade_automation topic decoded, with the feed's derived columns.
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
        CASE WHEN json_type(j, '$.trade_time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.trade_time') AS BIGINT) END AS trade_time,
        CASE WHEN json_type(j, '$.buyer_is_maker') = 'BOOLEAN' THEN CAST(json_extract(j, '$.buyer_is_maker') AS BOOLEAN) END AS buyer_is_maker
    FROM rec
)
SELECT symbol, price, quantity, trade_time, buyer_is_maker,
    CASE WHEN trade_time BETWEEN -62135596800000 AND 253402300799999 THEN strftime(epoch_ms(trade_time), '%Y-%m-%dT%H:%M:%S.%gZ') END AS trade_time_ts,
    price * quantity AS trade_value
FROM d
