-- Every record of the kline1m_automation topic decoded, with the feed's derived columns.
WITH rec AS (
    SELECT CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
    FROM topic_records
    WHERE topic = 'kline1m_automation'
),
d AS (
    SELECT
        CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN json_extract_string(j, '$.symbol') END AS symbol,
        CASE WHEN json_type(j, '$.event_time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.event_time') AS BIGINT) END AS event_time,
        CASE WHEN json_type(j, '$.start_time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.start_time') AS BIGINT) END AS start_time,
        CASE WHEN json_type(j, '$.close_time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.close_time') AS BIGINT) END AS close_time,
        CASE WHEN json_type(j, '$.open') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.open') AS DOUBLE) END AS open,
        CASE WHEN json_type(j, '$.close') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.close') AS DOUBLE) END AS close,
        CASE WHEN json_type(j, '$.high') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.high') AS DOUBLE) END AS high,
        CASE WHEN json_type(j, '$.low') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.low') AS DOUBLE) END AS low,
        CASE WHEN json_type(j, '$.volume') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.volume') AS DOUBLE) END AS volume,
        CASE WHEN json_type(j, '$.num_trades') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.num_trades') AS INTEGER) END AS num_trades,
        CASE WHEN json_type(j, '$.taker_buy_quote_volume') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.taker_buy_quote_volume') AS DOUBLE) END AS taker_buy_quote_volume,
        CASE WHEN json_type(j, '$.is_closed') = 'BOOLEAN' THEN CAST(json_extract(j, '$.is_closed') AS BOOLEAN) END AS is_closed
    FROM rec
)
SELECT symbol, event_time, start_time, close_time, open, close, high, low, volume, num_trades, taker_buy_quote_volume, is_closed,
    CASE WHEN open <> 0 THEN (close - open) / open END AS price_change_percent,
    high - low AS volatility,
    CASE WHEN event_time BETWEEN -62135596800000 AND 253402300799999 THEN strftime(epoch_ms(event_time), '%Y-%m-%dT%H:%M:%S.%gZ') END AS event_time_ts,
    CASE WHEN start_time BETWEEN -62135596800000 AND 253402300799999 THEN strftime(epoch_ms(start_time), '%Y-%m-%dT%H:%M:%S.%gZ') END AS start_time_ts,
    CASE WHEN close_time BETWEEN -62135596800000 AND 253402300799999 THEN strftime(epoch_ms(close_time), '%Y-%m-%dT%H:%M:%S.%gZ') END AS close_time_ts
FROM d
