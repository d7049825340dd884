-- Every record of the bookTicker_automation topic decoded, with the feed's derived columns.
WITH rec AS (
    SELECT CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
    FROM topic_records
    WHERE topic = 'bookTicker_automation'
),
d AS (
    SELECT
        CASE WHEN json_type(j, '$.update_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.update_id') AS BIGINT) END AS update_id,
        CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN json_extract_string(j, '$.symbol') END AS symbol,
        CASE WHEN json_type(j, '$.best_bid_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.best_bid_price') AS DOUBLE) END AS best_bid_price,
        CASE WHEN json_type(j, '$.best_bid_qty') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.best_bid_qty') AS DOUBLE) END AS best_bid_qty,
        CASE WHEN json_type(j, '$.best_ask_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.best_ask_price') AS DOUBLE) END AS best_ask_price,
        CASE WHEN json_type(j, '$.best_ask_qty') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.best_ask_qty') AS DOUBLE) END AS best_ask_qty
    FROM rec
)
SELECT update_id, symbol, best_bid_price, best_bid_qty, best_ask_price, best_ask_qty,
    best_ask_price - best_bid_price AS spread
FROM d
