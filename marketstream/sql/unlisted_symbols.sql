-- Raw frames per channel whose symbol is not a listed pair in trading status.
WITH obj AS (
    SELECT value FROM ws_frames WHERE json_valid(value) AND json_type(value) = 'OBJECT'
),
e AS (
    SELECT
        CASE WHEN json_type(value, '$.stream') = 'VARCHAR' THEN json_extract_string(value, '$.stream') END AS stream,
        CASE WHEN json_type(value, '$.data.s') = 'VARCHAR' THEN json_extract_string(value, '$.data.s') END AS data_symbol
    FROM obj
),
c AS (
    SELECT CASE WHEN strpos(stream, '@') > 0 THEN regexp_extract(stream, '@([^@]*)$', 1) END AS channel, data_symbol
    FROM e
)
SELECT
    c.channel,
    c.data_symbol,
    CASE WHEN p.symbol IS NULL THEN 'unlisted' ELSE 'not_trading' END AS reason,
    CAST(count(*) AS BIGINT) AS n_frames
FROM c
LEFT JOIN pairs p ON p.symbol = c.data_symbol
WHERE c.channel IS NOT NULL AND c.data_symbol IS NOT NULL
  AND (p.symbol IS NULL OR p.status <> 'TRADING')
GROUP BY 1, 2, 3
