-- Every epoch-millisecond time field of the feed records as UTC text.
WITH rec AS (
    SELECT topic, "partition", "offset",
        CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
    FROM topic_records
    WHERE topic IN ('trade_automation', 'ticker_automation', 'depth_automation', 'kline1m_automation')
),
fields AS (
    SELECT topic, "partition", "offset", 'trade_time' AS field, CASE WHEN json_type(j, '$.trade_time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.trade_time') AS BIGINT) END AS ms FROM rec WHERE topic = 'trade_automation'
    UNION ALL
    SELECT topic, "partition", "offset", 'event_time', CASE WHEN json_type(j, '$.event_time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.event_time') AS BIGINT) END FROM rec WHERE topic <> 'trade_automation'
    UNION ALL
    SELECT topic, "partition", "offset", 'start_time', CASE WHEN json_type(j, '$.start_time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.start_time') AS BIGINT) END FROM rec WHERE topic = 'kline1m_automation'
    UNION ALL
    SELECT topic, "partition", "offset", 'close_time', CASE WHEN json_type(j, '$.close_time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.close_time') AS BIGINT) END FROM rec WHERE topic = 'kline1m_automation'
)
SELECT topic, "partition", "offset", field, ms, CASE WHEN ms BETWEEN -62135596800000 AND 253402300799999 THEN strftime(epoch_ms(ms), '%Y-%m-%dT%H:%M:%S.%gZ') END AS iso
FROM fields
