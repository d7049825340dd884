-- Documents and columns of each feed index after one append of its topic's records.
SELECT CASE topic WHEN 'trade_automation' THEN 'trade_index' WHEN 'ticker_automation' THEN 'ticker_index'
                  WHEN 'depth_automation' THEN 'depth_index' WHEN 'bookTicker_automation' THEN 'bookticker_index'
                  ELSE 'kline1m_index' END AS index_name,
       CAST(count(*) AS BIGINT) AS n_docs,
       CAST(CASE topic WHEN 'trade_automation' THEN 7 WHEN 'ticker_automation' THEN 14 WHEN 'depth_automation' THEN 9
                       WHEN 'bookTicker_automation' THEN 7 ELSE 17 END AS INTEGER) AS n_columns
FROM topic_records
WHERE topic IN ('trade_automation', 'ticker_automation', 'depth_automation', 'bookTicker_automation', 'kline1m_automation')
GROUP BY topic
