-- One document per topic record under the id <topic>/<partition>/<offset>.
WITH rec AS (
    SELECT topic, "partition", "offset",
        CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
    FROM topic_records
)
SELECT topic || '/' || CAST("partition" AS VARCHAR) || '/' || CAST("offset" AS VARCHAR) AS doc_id,
       topic, "partition", "offset",
       CASE WHEN topic IN ('trade_automation', 'ticker_automation', 'depth_automation', 'bookTicker_automation', 'kline1m_automation')
            THEN CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN json_extract_string(j, '$.symbol') END END AS symbol
FROM rec
