-- Raw frames whose stream matches an active watchlist entry, ignoring case.
WITH keys AS (
    SELECT DISTINCT lower(regexp_replace(symbol, '^\s+|\s+$', '', 'g') || '@' || regexp_replace(channel, '^\s+|\s+$', '', 'g')) AS k
    FROM watchlist
    WHERE active AND regexp_replace(symbol, '^\s+|\s+$', '', 'g') <> ''
),
frames AS (
    SELECT conn_id, received_at, value, CASE WHEN json_valid(value) THEN value END AS j
    FROM ws_frames
),
envelope AS (
    SELECT conn_id, received_at, value,
        coalesce(json_type(j) = 'OBJECT', false) AS is_json,
        CASE WHEN json_type(j, '$.stream') = 'VARCHAR' THEN json_extract_string(j, '$.stream') END AS stream
    FROM frames
)
SELECT conn_id, received_at, value
FROM envelope
WHERE is_json AND lower(stream) IN (SELECT k FROM keys)
