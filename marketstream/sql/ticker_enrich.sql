-- Every record of the ticker_automation topic decoded, with the feed's derived columns.
WITH rec AS (
    SELECT CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
    FROM topic_records
    WHERE topic = 'ticker_automation'
),
d AS (
    SELECT
        CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN json_extract_string(j, '$.symbol') END AS symbol,
        CASE WHEN json_type(j, '$.open') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.open') AS DOUBLE) END AS open,
        CASE WHEN json_type(j, '$.close') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.close') AS DOUBLE) END AS close,
        CASE WHEN json_type(j, '$.high') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.high') AS DOUBLE) END AS high,
        CASE WHEN json_type(j, '$.low') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.low') AS DOUBLE) END AS low,
        CASE WHEN json_type(j, '$.price_change_percent') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.price_change_percent') AS DOUBLE) END AS price_change_percent,
        CASE WHEN json_type(j, '$.volume') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.volume') AS DOUBLE) END AS volume,
        CASE WHEN json_type(j, '$.quote_volume') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.quote_volume') AS DOUBLE) END AS quote_volume,
        CASE WHEN json_type(j, '$.best_bid_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.best_bid_price') AS DOUBLE) END AS best_bid_price,
        CASE WHEN json_type(j, '$.best_ask_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.best_ask_price') AS DOUBLE) END AS best_ask_price,
        CASE WHEN json_type(j, '$.num_trades') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.num_trades') AS INTEGER) END AS num_trades,
        CASE WHEN json_type(j, '$.event_time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.event_time') AS BIGINT) END AS event_time
    FROM rec
)
SELECT symbol, open, close, high, low, price_change_percent, volume, quote_volume, best_bid_price, best_ask_price, num_trades, event_time,
    CASE WHEN event_time BETWEEN -62135596800000 AND 253402300799999 THEN strftime(epoch_ms(event_time), '%Y-%m-%dT%H:%M:%S.%gZ') END AS event_time_ts,
    best_ask_price - best_bid_price AS spread
FROM d
