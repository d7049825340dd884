-- Daily flow of money between assets, every trade valued by itself in USDT.
WITH frames AS (
    SELECT conn_id, received_at, value, value AS j
    FROM ws_frames
    WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.stream') = 'VARCHAR'
      AND regexp_extract(json_extract_string(value, '$.stream'), '@([^@]*)$', 1) = 'trade'
),
fields AS (
    SELECT conn_id, received_at, value,
        CASE WHEN json_type(j, '$.data.s') = 'VARCHAR' THEN json_extract_string(j, '$.data.s') END AS symbol,
        CASE WHEN json_type(j, '$.data.t') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(j, '$.data.t') END AS trade_id,
        TRY_CAST(trim(json_extract_string(j, '$.data.p')) AS DOUBLE) AS price,
        TRY_CAST(trim(json_extract_string(j, '$.data.q')) AS DOUBLE) AS quantity,
        CASE WHEN json_type(j, '$.data.T') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.data.T') AS BIGINT) END AS trade_time,
        CASE WHEN json_type(j, '$.data.m') = 'BOOLEAN' THEN CAST(json_extract(j, '$.data.m') AS BOOLEAN) END AS buyer_is_maker
    FROM frames
),
once AS (
    SELECT *
    FROM fields
    WHERE symbol IS NOT NULL AND trade_id IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
      AND trade_time IS NOT NULL AND buyer_is_maker IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY received_at NULLS LAST, value, conn_id) = 1
),
trades AS (
    SELECT strftime(epoch_ms(trade_time), '%Y-%m-%d') AS day, base_asset, quote_asset, price, quantity, buyer_is_maker
    FROM once JOIN pairs USING (symbol)
    WHERE price > 0 AND quantity > 0
),
btc AS (
    SELECT quote_asset AS asset, day, sum(price * quantity) / sum(quantity) AS price
    FROM trades
    WHERE base_asset = 'BTC'
    GROUP BY 1, 2
),
valued AS (
    SELECT t.*, price * quantity * CASE quote_asset
        WHEN 'USDT' THEN 1
        WHEN 'BTC' THEN (SELECT max_by(b.price, b.day) FROM btc b WHERE b.asset = 'USDT' AND b.day <= t.day)
        ELSE (SELECT max_by(b.price, b.day) FROM btc b WHERE b.asset = 'USDT' AND b.day <= t.day)
            / (SELECT max_by(b.price, b.day) FROM btc b WHERE b.asset = t.quote_asset AND b.day <= t.day)
    END AS amount
    FROM trades t
),
flows AS (
    SELECT day, base_asset AS asset, NOT buyer_is_maker AS comes_in, amount FROM valued WHERE amount IS NOT NULL
    UNION ALL
    SELECT day, quote_asset, buyer_is_maker, amount FROM valued WHERE amount IS NOT NULL
)
SELECT day, asset, count(*) AS n_trades,
    sum(CASE WHEN comes_in THEN amount ELSE 0 END) AS inflow,
    sum(CASE WHEN comes_in THEN 0 ELSE amount END) AS outflow,
    sum(CASE WHEN comes_in THEN amount ELSE -amount END) AS net_flow
FROM flows
GROUP BY 1, 2
