-- Hourly depth panel per symbol: update count, mean first-level quantities and the last prices.
WITH rec AS (
    SELECT CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
    FROM topic_records
    WHERE topic = 'depth_automation'
),
d AS (
    SELECT
        CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN json_extract_string(j, '$.symbol') END AS symbol,
        CASE WHEN json_type(j, '$.event_time') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.event_time') AS BIGINT) END AS event_time,
        CASE WHEN json_type(j, '$.first_update_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.first_update_id') AS BIGINT) END AS first_update_id,
        CASE WHEN json_type(j, '$.last_update_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.last_update_id') AS BIGINT) END AS last_update_id,
        CASE WHEN json_type(j, '$.best_bid_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.best_bid_price') AS DOUBLE) END AS best_bid_price,
        CASE WHEN json_type(j, '$.best_bid_qty') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.best_bid_qty') AS DOUBLE) END AS best_bid_qty,
        CASE WHEN json_type(j, '$.best_ask_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.best_ask_price') AS DOUBLE) END AS best_ask_price,
        CASE WHEN json_type(j, '$.best_ask_qty') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.best_ask_qty') AS DOUBLE) END AS best_ask_qty
    FROM rec
),
b AS (
    SELECT *, event_time - (((event_time % 3600000) + 3600000) % 3600000) AS bucket_start
    FROM d
    WHERE symbol IS NOT NULL AND event_time IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, bucket_start
        ORDER BY last_update_id DESC NULLS LAST, event_time DESC NULLS LAST,
                 best_bid_price DESC NULLS LAST, best_ask_price DESC NULLS LAST) AS rn
    FROM b
)
SELECT
    symbol, bucket_start,
    CAST(count(*) AS BIGINT) AS n_updates,
    avg(best_bid_qty) AS avg_bid_qty,
    avg(best_ask_qty) AS avg_ask_qty,
    max(best_bid_price) FILTER (WHERE rn = 1) AS bid_price,
    max(best_ask_price) FILTER (WHERE rn = 1) AS ask_price
FROM ranked
GROUP BY 1, 2
