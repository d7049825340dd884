-- Stored rows per feed table and UTC date.
WITH rec AS (
    SELECT topic, "timestamp", CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
    FROM topic_records
    WHERE topic IN ('trade_automation', 'ticker_automation', 'depth_automation', 'bookTicker_automation', 'kline1m_automation')
),
dated AS (
    SELECT CASE topic WHEN 'trade_automation' THEN 'trade' WHEN 'ticker_automation' THEN 'ticker'
                      WHEN 'depth_automation' THEN 'depth' WHEN 'bookTicker_automation' THEN 'book_ticker' ELSE 'kline' END AS feed,
           CASE topic WHEN 'trade_automation' THEN CASE WHEN json_type(j, '$.trade_time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.trade_time') AS BIGINT) END
                      WHEN 'kline1m_automation' THEN CASE WHEN json_type(j, '$.start_time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.start_time') AS BIGINT) END
                      WHEN 'bookTicker_automation' THEN epoch_ms("timestamp")
                      ELSE CASE WHEN json_type(j, '$.event_time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.event_time') AS BIGINT) END END AS ms
    FROM rec
)
SELECT feed, CASE WHEN ms BETWEEN -62135596800000 AND 253402300799999 THEN strftime(epoch_ms(ms), '%Y-%m-%d') END AS date,
       CAST(count(*) AS BIGINT) AS n_rows
FROM dated
GROUP BY 1, 2
