-- Every record of the five feed topics with its position.
SELECT topic, "partition", "offset", "timestamp", value
FROM topic_records
WHERE topic IN ('trade_automation', 'ticker_automation', 'depth_automation', 'bookTicker_automation', 'kline1m_automation')
