-- Every topic record decoded by its topic's field list into the shared record layout.
WITH rec AS (
    SELECT topic, "partition", "offset",
        CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
    FROM topic_records
)
SELECT topic, "partition", "offset",
    CASE WHEN topic IN ('trade_automation', 'ticker_automation', 'depth_automation', 'bookTicker_automation', 'kline1m_automation') THEN CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN json_extract_string(j, '$.symbol') END END AS symbol,
    CASE WHEN topic IN ('trade_automation') THEN CASE WHEN json_type(j, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.price') AS DOUBLE) END END AS price,
    CASE WHEN topic IN ('trade_automation') THEN CASE WHEN json_type(j, '$.quantity') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.quantity') AS DOUBLE) END END AS quantity,
    CASE WHEN topic IN ('trade_automation') THEN CASE WHEN json_type(j, '$.trade_time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.trade_time') AS BIGINT) END END AS trade_time,
    CASE WHEN topic IN ('trade_automation') THEN CASE WHEN json_type(j, '$.buyer_is_maker') = 'BOOLEAN' THEN CAST(json_extract(j, '$.buyer_is_maker') AS BOOLEAN) END END AS buyer_is_maker,
    CASE WHEN topic IN ('ticker_automation', 'kline1m_automation') THEN CASE WHEN json_type(j, '$.open') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.open') AS DOUBLE) END END AS open,
    CASE WHEN topic IN ('ticker_automation', 'kline1m_automation') THEN CASE WHEN json_type(j, '$.close') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.close') AS DOUBLE) END END AS close,
    CASE WHEN topic IN ('ticker_automation', 'kline1m_automation') THEN CASE WHEN json_type(j, '$.high') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.high') AS DOUBLE) END END AS high,
    CASE WHEN topic IN ('ticker_automation', 'kline1m_automation') THEN CASE WHEN json_type(j, '$.low') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.low') AS DOUBLE) END END AS low,
    CASE WHEN topic IN ('ticker_automation') THEN CASE WHEN json_type(j, '$.price_change_percent') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.price_change_percent') AS DOUBLE) END END AS price_change_percent,
    CASE WHEN topic IN ('ticker_automation', 'kline1m_automation') THEN CASE WHEN json_type(j, '$.volume') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.volume') AS DOUBLE) END END AS volume,
    CASE WHEN topic IN ('ticker_automation') THEN CASE WHEN json_type(j, '$.quote_volume') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.quote_volume') AS DOUBLE) END END AS quote_volume,
    CASE WHEN topic IN ('ticker_automation', 'depth_automation', 'bookTicker_automation') THEN CASE WHEN json_type(j, '$.best_bid_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.best_bid_price') AS DOUBLE) END END AS best_bid_price,
    CASE WHEN topic IN ('ticker_automation', 'depth_automation', 'bookTicker_automation') THEN CASE WHEN json_type(j, '$.best_ask_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.best_ask_price') AS DOUBLE) END END AS best_ask_price,
    CASE WHEN topic IN ('depth_automation', 'bookTicker_automation') THEN CASE WHEN json_type(j, '$.best_bid_qty') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.best_bid_qty') AS DOUBLE) END END AS best_bid_qty,
    CASE WHEN topic IN ('depth_automation', 'bookTicker_automation') THEN CASE WHEN json_type(j, '$.best_ask_qty') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.best_ask_qty') AS DOUBLE) END END AS best_ask_qty,
    CASE WHEN topic IN ('ticker_automation', 'kline1m_automation') THEN CASE WHEN json_type(j, '$.num_trades') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.num_trades') AS INTEGER) END END AS num_trades,
    CASE WHEN topic IN ('ticker_automation', 'depth_automation', 'kline1m_automation') THEN CASE WHEN json_type(j, '$.event_time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.event_time') AS BIGINT) END END AS event_time,
    CASE WHEN topic IN ('depth_automation') THEN CASE WHEN json_type(j, '$.first_update_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.first_update_id') AS BIGINT) END END AS first_update_id,
    CASE WHEN topic IN ('depth_automation') THEN CASE WHEN json_type(j, '$.last_update_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.last_update_id') AS BIGINT) END END AS last_update_id,
    CASE WHEN topic IN ('bookTicker_automation') THEN CASE WHEN json_type(j, '$.update_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.update_id') AS BIGINT) END END AS update_id,
    CASE WHEN topic IN ('kline1m_automation') THEN CASE WHEN json_type(j, '$.start_time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.start_time') AS BIGINT) END END AS start_time,
    CASE WHEN topic IN ('kline1m_automation') THEN CASE WHEN json_type(j, '$.close_time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.close_time') AS BIGINT) END END AS close_time,
    CASE WHEN topic IN ('kline1m_automation') THEN CASE WHEN json_type(j, '$.taker_buy_quote_volume') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.taker_buy_quote_volume') AS DOUBLE) END END AS taker_buy_quote_volume,
    CASE WHEN topic IN ('kline1m_automation') THEN CASE WHEN json_type(j, '$.is_closed') = 'BOOLEAN' THEN CAST(json_extract(j, '$.is_closed') AS BOOLEAN) END END AS is_closed
FROM rec
