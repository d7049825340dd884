-- Arrival minus exchange event time of raw frames per channel, symbol and UTC day of arrival.
WITH obj AS (
    SELECT received_at, value
    FROM ws_frames
    WHERE received_at IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
),
e AS (
    SELECT
        epoch_ms(received_at) AS recv_ms,
        CASE WHEN json_type(value, '$.stream') = 'VARCHAR' THEN json_extract_string(value, '$.stream') END AS stream,
        CASE WHEN json_type(value, '$.data.s') = 'VARCHAR' THEN json_extract_string(value, '$.data.s') END AS data_symbol,
        CASE WHEN json_type(value, '$.data.E') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(value, '$.data.E') AS BIGINT) END AS event_ms
    FROM obj
),
c AS (
    SELECT
        CASE WHEN strpos(stream, '@') > 0 THEN regexp_extract(stream, '@([^@]*)$', 1) END AS channel,
        data_symbol,
        strftime(epoch_ms(recv_ms), '%Y-%m-%d') AS day,
        recv_ms - event_ms AS latency
    FROM e
    WHERE event_ms IS NOT NULL AND data_symbol IS NOT NULL
)
SELECT
    channel, data_symbol, day,
    CAST(count(*) AS BIGINT) AS n_frames,
    min(latency) AS min_ms,
    avg(latency) AS avg_ms,
    max(latency) AS max_ms,
    CAST(count(*) FILTER (WHERE latency > 5000) AS BIGINT) AS n_late,
    CAST(count(*) FILTER (WHERE latency < 0) AS BIGINT) AS n_negative
FROM c
WHERE channel IS NOT NULL
GROUP BY 1, 2, 3
