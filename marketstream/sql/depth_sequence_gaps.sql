-- Breaks in each symbol's order-book update sequence from the raw depth frames.
WITH obj AS (
    SELECT value FROM ws_frames WHERE json_valid(value) AND json_type(value) = 'OBJECT'
),
d AS (
    SELECT
        CASE WHEN json_type(value, '$.stream') = 'VARCHAR' THEN json_extract_string(value, '$.stream') END AS stream,
        CASE WHEN json_type(value, '$.data.s') = 'VARCHAR' THEN json_extract_string(value, '$.data.s') END AS symbol,
        CASE WHEN json_type(value, '$.data.U') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(value, '$.data.U') AS BIGINT) END AS first_update_id,
        CASE WHEN json_type(value, '$.data.u') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(value, '$.data.u') AS BIGINT) END AS last_update_id
    FROM obj
),
updates AS (
    SELECT DISTINCT symbol, first_update_id, last_update_id
    FROM d
    WHERE strpos(stream, '@') > 0 AND regexp_extract(stream, '@([^@]*)$', 1) = 'depth'
      AND symbol IS NOT NULL AND first_update_id IS NOT NULL AND last_update_id IS NOT NULL
),
ordered AS (
    SELECT *, lag(last_update_id) OVER (PARTITION BY symbol ORDER BY last_update_id, first_update_id) AS prev_last_update_id
    FROM updates
)
SELECT symbol, prev_last_update_id, first_update_id, last_update_id,
       first_update_id - (prev_last_update_id + 1) AS missing
FROM ordered
WHERE prev_last_update_id IS NOT NULL AND first_update_id <> prev_last_update_id + 1
