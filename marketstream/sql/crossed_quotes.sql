-- Ticker and book-ticker records whose best bid is at or above the best ask.
WITH rec AS (
    SELECT "topic", "partition", "offset", CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
    FROM topic_records
    WHERE topic = 'ticker_automation' OR topic = 'bookTicker_automation'
),
d AS (
    SELECT
        "topic", "partition", "offset", CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN json_extract_string(j, '$.symbol') END AS symbol,
        CASE WHEN json_type(j, '$.best_bid_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.best_bid_price') AS DOUBLE) END AS best_bid_price,
        CASE WHEN json_type(j, '$.best_ask_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.best_ask_price') AS DOUBLE) END AS best_ask_price
    FROM rec
)
SELECT "topic", "partition", "offset", symbol, best_bid_price AS bid, best_ask_price AS ask,
       best_ask_price - best_bid_price AS spread
FROM d
WHERE best_bid_price IS NOT NULL AND best_ask_price IS NOT NULL AND best_bid_price >= best_ask_price
