-- Rows and rows without a decoded symbol received by each feed index.
WITH rec AS (
    SELECT topic, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
    FROM topic_records
    WHERE topic IN ('trade_automation', 'ticker_automation', 'depth_automation', 'bookTicker_automation', 'kline1m_automation')
)
SELECT CASE topic WHEN 'trade_automation' THEN 'trade_index' WHEN 'ticker_automation' THEN 'ticker_index'
                  WHEN 'depth_automation' THEN 'depth_index' WHEN 'bookTicker_automation' THEN 'bookticker_index'
                  ELSE 'kline1m_index' END AS index_name,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE json_type(j, '$.symbol') IS DISTINCT FROM 'VARCHAR') AS BIGINT) AS n_null_symbol
FROM rec
GROUP BY topic
