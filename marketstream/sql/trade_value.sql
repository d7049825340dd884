-- Value of every trade record, price times quantity.
WITH rec AS (
    SELECT "topic", "partition", "offset", CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
    FROM topic_records
    WHERE topic = 'trade_automation'
),
d AS (
    SELECT
        "topic", "partition", "offset", CASE WHEN json_type(j, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.price') AS DOUBLE) END AS price,
        CASE WHEN json_type(j, '$.quantity') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.quantity') AS DOUBLE) END AS quantity
    FROM rec
)
SELECT "topic", "partition", "offset", price, quantity, price * quantity AS trade_value
FROM d
