-- Hourly quoted-spread statistics per symbol from the ticker topic's wire records.
WITH rec AS (
    SELECT decode(value) AS j
    FROM topic_records
    WHERE topic = 'ticker_automation' AND value IS NOT NULL
),
obj AS (
    SELECT j FROM rec WHERE json_valid(j) AND json_type(j) = 'OBJECT'
),
t AS (
    SELECT
        CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN json_extract_string(j, '$.symbol') END AS symbol,
        CASE WHEN json_type(j, '$.event_time') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.event_time') AS BIGINT) END AS event_time,
        CASE WHEN json_type(j, '$.best_bid_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.best_bid_price') AS DOUBLE) END AS bid,
        CASE WHEN json_type(j, '$.best_ask_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.best_ask_price') AS DOUBLE) END AS ask
    FROM obj
),
q AS (
    SELECT symbol, event_time - (((event_time % 3600000) + 3600000) % 3600000) AS bucket_start,
           ask - bid AS spread, (bid + ask) / 2 AS mid
    FROM t
    WHERE symbol IS NOT NULL AND event_time IS NOT NULL AND bid IS NOT NULL AND ask IS NOT NULL
)
SELECT
    symbol, bucket_start,
    CAST(count(*) AS BIGINT) AS n_quotes,
    min(spread) AS min_spread,
    avg(spread) AS avg_spread,
    max(spread) AS max_spread,
    CAST(count(*) FILTER (WHERE spread < 0) AS BIGINT) AS n_crossed,
    avg(CASE WHEN mid > 0 THEN 10000.0 * spread / mid END) AS avg_spread_bps
FROM q
GROUP BY 1, 2
