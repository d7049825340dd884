-- Per capture run: frames, time covered, frames in the daily window, rejects and symbols.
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
),
records AS (
    SELECT conn_id, received_at, value, channel, CASE WHEN symbol IS NULL THEN 'symbol' WHEN price IS NULL THEN 'price' WHEN quantity IS NULL THEN 'quantity' WHEN trade_time IS NULL THEN 'trade_time' WHEN buyer_is_maker IS NULL THEN 'buyer_is_maker' END AS missing
    FROM (
        SELECT conn_id, received_at, value, channel,
            CASE WHEN json_type(j, '$.data.s') = 'VARCHAR' THEN json_extract_string(j, '$.data.s') END AS symbol,
            CASE WHEN json_type(j, '$.data.p') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.p') AS DOUBLE) WHEN json_type(j, '$.data.p') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.p')) AS DOUBLE) END AS price,
            CASE WHEN json_type(j, '$.data.q') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.q') AS DOUBLE) WHEN json_type(j, '$.data.q') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.q')) AS DOUBLE) END AS quantity,
            CASE WHEN json_type(j, '$.data.T') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.data.T') AS BIGINT) END AS trade_time,
            CASE WHEN json_type(j, '$.data.m') = 'BOOLEAN' THEN CAST(json_extract(j, '$.data.m') AS BOOLEAN) END AS buyer_is_maker
        FROM envelope
        WHERE is_json AND has_data AND channel = 'trade'
    )
    UNION ALL
    SELECT conn_id, received_at, value, channel, CASE WHEN symbol IS NULL THEN 'symbol' WHEN open IS NULL THEN 'open' WHEN close IS NULL THEN 'close' WHEN high IS NULL THEN 'high' WHEN low IS NULL THEN 'low' WHEN price_change_percent IS NULL THEN 'price_change_percent' WHEN volume IS NULL THEN 'volume' WHEN quote_volume IS NULL THEN 'quote_volume' WHEN best_bid_price IS NULL THEN 'best_bid_price' WHEN best_ask_price IS NULL THEN 'best_ask_price' WHEN num_trades IS NULL THEN 'num_trades' WHEN event_time IS NULL THEN 'event_time' END AS missing
    FROM (
        SELECT conn_id, received_at, value, channel,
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
        WHERE is_json AND has_data AND channel = 'ticker'
    )
    UNION ALL
    SELECT conn_id, received_at, value, channel, CASE WHEN symbol IS NULL THEN 'symbol' WHEN event_time IS NULL THEN 'event_time' WHEN first_update_id IS NULL THEN 'first_update_id' WHEN last_update_id IS NULL THEN 'last_update_id' WHEN best_bid_price IS NULL THEN 'best_bid_price' WHEN best_bid_qty IS NULL THEN 'best_bid_qty' WHEN best_ask_price IS NULL THEN 'best_ask_price' WHEN best_ask_qty IS NULL THEN 'best_ask_qty' END AS missing
    FROM (
        SELECT conn_id, received_at, value, channel,
            CASE WHEN json_type(j, '$.data.s') = 'VARCHAR' THEN json_extract_string(j, '$.data.s') END AS symbol,
            CASE WHEN json_type(j, '$.data.E') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.data.E') AS BIGINT) END AS event_time,
            CASE WHEN json_type(j, '$.data.U') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.data.U') AS BIGINT) END AS first_update_id,
            CASE WHEN json_type(j, '$.data.u') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.data.u') AS BIGINT) END AS last_update_id,
            CASE WHEN json_type(j, '$.data.b[0][0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.b[0][0]') AS DOUBLE) WHEN json_type(j, '$.data.b[0][0]') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.b[0][0]')) AS DOUBLE) END AS best_bid_price,
            CASE WHEN json_type(j, '$.data.b[0][1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.b[0][1]') AS DOUBLE) WHEN json_type(j, '$.data.b[0][1]') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.b[0][1]')) AS DOUBLE) END AS best_bid_qty,
            CASE WHEN json_type(j, '$.data.a[0][0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.a[0][0]') AS DOUBLE) WHEN json_type(j, '$.data.a[0][0]') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.a[0][0]')) AS DOUBLE) END AS best_ask_price,
            CASE WHEN json_type(j, '$.data.a[0][1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.a[0][1]') AS DOUBLE) WHEN json_type(j, '$.data.a[0][1]') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.a[0][1]')) AS DOUBLE) END AS best_ask_qty
        FROM envelope
        WHERE is_json AND has_data AND channel = 'depth'
    )
    UNION ALL
    SELECT conn_id, received_at, value, channel, CASE WHEN update_id IS NULL THEN 'update_id' WHEN symbol IS NULL THEN 'symbol' WHEN best_bid_price IS NULL THEN 'best_bid_price' WHEN best_bid_qty IS NULL THEN 'best_bid_qty' WHEN best_ask_price IS NULL THEN 'best_ask_price' WHEN best_ask_qty IS NULL THEN 'best_ask_qty' END AS missing
    FROM (
        SELECT conn_id, received_at, value, channel,
            CASE WHEN json_type(j, '$.data.u') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.data.u') AS BIGINT) END AS update_id,
            CASE WHEN json_type(j, '$.data.s') = 'VARCHAR' THEN json_extract_string(j, '$.data.s') END AS symbol,
            CASE WHEN json_type(j, '$.data.b') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.b') AS DOUBLE) WHEN json_type(j, '$.data.b') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.b')) AS DOUBLE) END AS best_bid_price,
            CASE WHEN json_type(j, '$.data.B') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.B') AS DOUBLE) WHEN json_type(j, '$.data.B') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.B')) AS DOUBLE) END AS best_bid_qty,
            CASE WHEN json_type(j, '$.data.a') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.a') AS DOUBLE) WHEN json_type(j, '$.data.a') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.a')) AS DOUBLE) END AS best_ask_price,
            CASE WHEN json_type(j, '$.data.A') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.A') AS DOUBLE) WHEN json_type(j, '$.data.A') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.A')) AS DOUBLE) END AS best_ask_qty
        FROM envelope
        WHERE is_json AND has_data AND channel = 'bookTicker'
    )
    UNION ALL
    SELECT conn_id, received_at, value, channel, CASE WHEN symbol IS NULL THEN 'symbol' WHEN event_time IS NULL THEN 'event_time' WHEN start_time IS NULL THEN 'start_time' WHEN close_time IS NULL THEN 'close_time' WHEN open IS NULL THEN 'open' WHEN close IS NULL THEN 'close' WHEN high IS NULL THEN 'high' WHEN low IS NULL THEN 'low' WHEN volume IS NULL THEN 'volume' WHEN num_trades IS NULL THEN 'num_trades' WHEN taker_buy_quote_volume IS NULL THEN 'taker_buy_quote_volume' WHEN is_closed IS NULL THEN 'is_closed' END AS missing
    FROM (
        SELECT conn_id, received_at, value, channel,
            CASE WHEN json_type(j, '$.data.s') = 'VARCHAR' THEN json_extract_string(j, '$.data.s') END AS symbol,
            CASE WHEN json_type(j, '$.data.E') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.data.E') AS BIGINT) END AS event_time,
            CASE WHEN json_type(j, '$.data.k.t') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.data.k.t') AS BIGINT) END AS start_time,
            CASE WHEN json_type(j, '$.data.k.T') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.data.k.T') AS BIGINT) END AS close_time,
            CASE WHEN json_type(j, '$.data.k.o') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.k.o') AS DOUBLE) WHEN json_type(j, '$.data.k.o') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.k.o')) AS DOUBLE) END AS open,
            CASE WHEN json_type(j, '$.data.k.c') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.k.c') AS DOUBLE) WHEN json_type(j, '$.data.k.c') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.k.c')) AS DOUBLE) END AS close,
            CASE WHEN json_type(j, '$.data.k.h') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.k.h') AS DOUBLE) WHEN json_type(j, '$.data.k.h') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.k.h')) AS DOUBLE) END AS high,
            CASE WHEN json_type(j, '$.data.k.l') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.k.l') AS DOUBLE) WHEN json_type(j, '$.data.k.l') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.k.l')) AS DOUBLE) END AS low,
            CASE WHEN json_type(j, '$.data.k.v') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.k.v') AS DOUBLE) WHEN json_type(j, '$.data.k.v') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.k.v')) AS DOUBLE) END AS volume,
            CASE WHEN json_type(j, '$.data.k.n') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.data.k.n') AS INTEGER) END AS num_trades,
            CASE WHEN json_type(j, '$.data.k.Q') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.data.k.Q') AS DOUBLE) WHEN json_type(j, '$.data.k.Q') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.data.k.Q')) AS DOUBLE) END AS taker_buy_quote_volume,
            CASE WHEN json_type(j, '$.data.k.x') = 'BOOLEAN' THEN CAST(json_extract(j, '$.data.k.x') AS BOOLEAN) END AS is_closed
        FROM envelope
        WHERE is_json AND has_data AND channel = 'kline_1m'
    )
),
checked AS (
    SELECT conn_id, received_at, value, channel,
        CASE WHEN missing IS NOT NULL THEN 'missing_field' END AS reason,
        missing AS field
    FROM records
    UNION ALL
    SELECT conn_id, received_at, value, channel,
        CASE WHEN NOT is_json THEN 'not_json' WHEN NOT has_data THEN 'no_data' ELSE 'unknown_channel' END AS reason,
        NULL AS field
    FROM envelope
    WHERE NOT is_json OR NOT has_data OR channel IS NULL
       OR channel NOT IN ('trade', 'ticker', 'depth', 'bookTicker', 'kline_1m')
),
timed AS (
    SELECT e.conn_id, e.received_at, e.data_symbol,
        CASE WHEN e.received_at IS NOT NULL THEN epoch_ms(e.received_at)
             WHEN e.is_json AND json_type(e.j, '$.data.E') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(e.j, '$.data.E') AS BIGINT) END AS ms
    FROM envelope e
),
rejects AS (
    SELECT conn_id, count(*) AS n FROM checked WHERE reason IS NOT NULL GROUP BY conn_id
)
SELECT t.conn_id,
    CAST(count(*) AS BIGINT) AS n_frames,
    min(t.received_at) AS first_received,
    max(t.received_at) AS last_received,
    CAST(count(*) FILTER (WHERE t.ms IS NOT NULL AND ((t.ms % 86400000) + 86400000) % 86400000 < 600000) AS BIGINT) AS n_in_window,
    CAST(coalesce(any_value(r.n), 0) AS BIGINT) AS n_rejected,
    CAST(count(DISTINCT t.data_symbol) AS BIGINT) AS n_symbols
FROM timed t
LEFT JOIN rejects r ON r.conn_id = t.conn_id
GROUP BY t.conn_id
