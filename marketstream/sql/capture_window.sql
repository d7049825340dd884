-- Frames inside the first 600 seconds of their UTC day, by arrival time or else the frame's event time.
WITH t AS (
    SELECT conn_id, received_at, value,
        CASE
            WHEN received_at IS NOT NULL THEN epoch_ms(received_at)
            WHEN json_valid(value) AND json_type(value, '$.data.E') IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract(value, '$.data.E') AS BIGINT)
        END AS ms
    FROM ws_frames
)
SELECT conn_id, received_at, value
FROM t
WHERE ms IS NOT NULL AND ((ms % 86400000) + 86400000) % 86400000 < 600000
