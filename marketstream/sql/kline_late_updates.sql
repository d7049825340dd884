-- Candle updates sent after their candle closed, per symbol and UTC day of the candle start.
WITH rec AS (
    SELECT CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
    FROM topic_records
    WHERE topic = 'kline1m_automation'
),
d AS (
    SELECT
        CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN json_extract_string(j, '$.symbol') END AS symbol,
        CASE WHEN json_type(j, '$.event_time') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.event_time') AS BIGINT) END AS event_time,
        CASE WHEN json_type(j, '$.start_time') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.start_time') AS BIGINT) END AS start_time,
        CASE WHEN json_type(j, '$.close_time') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.close_time') AS BIGINT) END AS close_time,
        CASE WHEN json_type(j, '$.is_closed') = 'BOOLEAN' THEN CAST(json_extract(j, '$.is_closed') AS BOOLEAN) END AS is_closed
    FROM rec
)
SELECT
    symbol,
    strftime(epoch_ms(start_time), '%Y-%m-%d') AS day,
    CAST(count(*) AS BIGINT) AS n_updates,
    CAST(count(*) FILTER (WHERE event_time > close_time) AS BIGINT) AS n_after_close,
    CAST(count(*) FILTER (WHERE event_time > close_time AND is_closed) AS BIGINT) AS n_closed_late,
    max(event_time - close_time) FILTER (WHERE event_time > close_time) AS max_delay_ms
FROM d
WHERE symbol IS NOT NULL AND event_time IS NOT NULL AND start_time IS NOT NULL AND close_time IS NOT NULL
GROUP BY 1, 2
