-- Range of every candle update, high minus low.
WITH rec AS (
    SELECT "topic", "partition", "offset", CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
    FROM topic_records
    WHERE topic = 'kline1m_automation'
),
d AS (
    SELECT
        "topic", "partition", "offset", CASE WHEN json_type(j, '$.high') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.high') AS DOUBLE) END AS high,
        CASE WHEN json_type(j, '$.low') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.low') AS DOUBLE) END AS low
    FROM rec
)
SELECT "topic", "partition", "offset", high, low, high - low AS volatility
FROM d
