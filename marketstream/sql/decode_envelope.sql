-- Envelope of every raw frame: JSON object or not, stream name, channel, symbols.
WITH env AS (
    SELECT
        conn_id, received_at, value,
        CASE WHEN json_valid(value) THEN value END AS j
    FROM ws_frames
),
env1 AS (
    SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS is_json FROM env
),
env2 AS (
    SELECT *,
        CASE WHEN is_json AND json_type(j, '$.stream') = 'VARCHAR' THEN json_extract_string(j, '$.stream') END AS stream,
        coalesce(is_json AND json_type(j, '$.data') = 'OBJECT', false) AS has_data,
        CASE WHEN is_json AND json_type(j, '$.data.s') = 'VARCHAR' THEN json_extract_string(j, '$.data.s') END AS data_symbol
    FROM env1
),
envelope AS (
    SELECT *,
        CASE WHEN strpos(stream, '@') > 0 THEN regexp_extract(stream, '@([^@]*)$', 1) END AS channel,
        CASE WHEN strpos(stream, '@') > 0 THEN regexp_extract(stream, '^(.*)@[^@]*$', 1) END AS stream_symbol
    FROM env2
)
SELECT conn_id, received_at, is_json, stream, channel, stream_symbol, has_data, data_symbol
FROM envelope
