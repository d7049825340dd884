-- Every record of the depth_automation topic decoded, with the feed's derived columns.
WITH rec AS (
    SELECT CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
    FROM topic_records
    WHERE topic = 'depth_automation'
),
d AS (
    SELECT
        CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN json_extract_string(j, '$.symbol') END AS symbol,
        CASE WHEN json_type(j, '$.event_time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.event_time') AS BIGINT) END AS event_time,
        CASE WHEN json_type(j, '$.first_update_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.first_update_id') AS BIGINT) END AS first_update_id,
        CASE WHEN json_type(j, '$.last_update_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.last_update_id') AS BIGINT) END AS last_update_id,
        CASE WHEN json_type(j, '$.best_bid_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.best_bid_price') AS DOUBLE) END AS best_bid_price,
        CASE WHEN json_type(j, '$.best_bid_qty') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.best_bid_qty') AS DOUBLE) END AS best_bid_qty,
        CASE WHEN json_type(j, '$.best_ask_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.best_ask_price') AS DOUBLE) END AS best_ask_price,
        CASE WHEN json_type(j, '$.best_ask_qty') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.best_ask_qty') AS DOUBLE) END AS best_ask_qty
    FROM rec
)
SELECT symbol, event_time, first_update_id, last_update_id, best_bid_price, best_bid_qty, best_ask_price, best_ask_qty,
    CASE WHEN event_time BETWEEN -62135596800000 AND 253402300799999 THEN strftime(epoch_ms(event_time), '%Y-%m-%dT%H:%M:%S.%gZ') END AS event_time_ts
FROM d
