-- First listed level on each side of every raw depth update, with the number of levels.
WITH frames AS (
    SELECT conn_id, received_at, value, CASE WHEN json_valid(value) THEN value END AS j
    FROM ws_frames
),
envelope AS (
    SELECT *,
        coalesce(json_type(j) = 'OBJECT', false) AS is_json,
        CASE WHEN json_type(j, '$.stream') = 'VARCHAR' THEN json_extract_string(j, '$.stream') END AS stream,
        coalesce(json_type(j, '$.data') = 'OBJECT', false) AS has_data
    FROM frames
),
depth AS (
    SELECT j FROM envelope
    WHERE is_json AND strpos(stream, '@') > 0 AND regexp_extract(stream, '@([^@]*)$', 1) = 'depth'
)
SELECT
    CASE WHEN json_type(j, '$.data.s') = 'VARCHAR' THEN json_extract_string(j, '$.data.s') END AS symbol,
    CASE WHEN json_type(j, '$.data.u') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.data.u') AS BIGINT) END AS last_update_id,
    CASE WHEN json_type(j, '$.data.b[0][0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.b[0][0]') AS DOUBLE) WHEN json_type(j, '$.data.b[0][0]') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.b[0][0]')) AS DOUBLE) END AS bid_price,
    CASE WHEN json_type(j, '$.data.b[0][1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.b[0][1]') AS DOUBLE) WHEN json_type(j, '$.data.b[0][1]') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.b[0][1]')) AS DOUBLE) END AS bid_qty,
    CASE WHEN json_type(j, '$.data.a[0][0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.a[0][0]') AS DOUBLE) WHEN json_type(j, '$.data.a[0][0]') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.a[0][0]')) AS DOUBLE) END AS ask_price,
    CASE WHEN json_type(j, '$.data.a[0][1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.a[0][1]') AS DOUBLE) WHEN json_type(j, '$.data.a[0][1]') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.a[0][1]')) AS DOUBLE) END AS ask_qty,
    CASE WHEN json_type(j, '$.data.b') = 'ARRAY' THEN CAST(json_array_length(j, '$.data.b') AS INTEGER) END AS n_bid_levels,
    CASE WHEN json_type(j, '$.data.a') = 'ARRAY' THEN CAST(json_array_length(j, '$.data.a') AS INTEGER) END AS n_ask_levels
FROM depth
