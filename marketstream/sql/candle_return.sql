-- Return of every candle update as a plain ratio.
WITH rec AS (
    SELECT "topic", "partition", "offset", CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
    FROM topic_records
    WHERE topic = 'kline1m_automation'
),
d AS (
    SELECT
        "topic", "partition", "offset", CASE WHEN json_type(j, '$.open') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.open') AS DOUBLE) END AS open,
        CASE WHEN json_type(j, '$.close') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.close') AS DOUBLE) END AS close
    FROM rec
)
SELECT "topic", "partition", "offset", open, close, CASE WHEN open <> 0 THEN (close - open) / open END AS price_change_percent
FROM d
