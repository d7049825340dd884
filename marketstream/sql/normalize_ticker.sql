-- Raw ticker frames projected onto the flat ticker record.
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
SELECT
        CASE WHEN json_type(j, '$.data.s') = 'VARCHAR' THEN json_extract_string(j, '$.data.s') END AS symbol,
        CASE WHEN json_type(j, '$.data.o') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.o') AS DOUBLE) WHEN json_type(j, '$.data.o') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.o')) AS DOUBLE) END AS open,
        CASE WHEN json_type(j, '$.data.c') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.c') AS DOUBLE) WHEN json_type(j, '$.data.c') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.c')) AS DOUBLE) END AS close,
        CASE WHEN json_type(j, '$.data.h') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.h') AS DOUBLE) WHEN json_type(j, '$.data.h') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.h')) AS DOUBLE) END AS high,
        CASE WHEN json_type(j, '$.data.l') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.l') AS DOUBLE) WHEN json_type(j, '$.data.l') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.l')) AS DOUBLE) END AS low,
        CASE WHEN json_type(j, '$.data.P') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.P') AS DOUBLE) WHEN json_type(j, '$.data.P') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.P')) AS DOUBLE) END AS price_change_percent,
        CASE WHEN json_type(j, '$.data.v') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.v') AS DOUBLE) WHEN json_type(j, '$.data.v') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.v')) AS DOUBLE) END AS volume,
        CASE WHEN json_type(j, '$.data.q') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.q') AS DOUBLE) WHEN json_type(j, '$.data.q') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.q')) AS DOUBLE) END AS quote_volume,
        CASE WHEN json_type(j, '$.data.b') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.b') AS DOUBLE) WHEN json_type(j, '$.data.b') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.b')) AS DOUBLE) END AS best_bid_price,
        CASE WHEN json_type(j, '$.data.a') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.a') AS DOUBLE) WHEN json_type(j, '$.data.a') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.a')) AS DOUBLE) END AS best_ask_price,
        CASE WHEN json_type(j, '$.data.n') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.data.n') AS INTEGER) END AS num_trades,
        CASE WHEN json_type(j, '$.data.E') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.data.E') AS BIGINT) END AS event_time
FROM envelope
WHERE is_json AND channel = 'ticker'
