-- Every minute's order book rebuilt from its snapshot and all updates so far, minute by minute.
WITH frames AS (
    SELECT value, CASE WHEN json_valid(value) THEN value END AS j
    FROM ws_frames
),
depth AS (
    SELECT row_number() OVER () AS fid, j,
        CASE WHEN json_type(j, '$.data.s') = 'VARCHAR' THEN json_extract_string(j, '$.data.s') END AS symbol,
        CASE WHEN json_type(j, '$.data.u') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.data.u') AS BIGINT) END AS u,
        CASE WHEN json_type(j, '$.data.E') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.data.E') AS BIGINT) END AS t
    FROM frames
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.stream') = 'VARCHAR'
      AND strpos(json_extract_string(j, '$.stream'), '@') > 0
      AND regexp_extract(json_extract_string(j, '$.stream'), '@([^@]*)$', 1) = 'depth'
),
sides AS (
    SELECT fid, symbol, u, t, j, 'bid' AS side, 'b' AS key FROM depth WHERE symbol IS NOT NULL AND u IS NOT NULL
    UNION ALL
    SELECT fid, symbol, u, t, j, 'ask' AS side, 'a' AS key FROM depth WHERE symbol IS NOT NULL AND u IS NOT NULL
),
entries AS (
    SELECT fid, symbol, u, t, side, key, j,
        unnest(range(CASE WHEN json_type(j, '$.data.' || key) = 'ARRAY' THEN CAST(json_array_length(j, '$.data.' || key) AS BIGINT) ELSE 0 END)) AS pos
    FROM sides
),
levels AS (
    SELECT fid, symbol, u, t, side, pos,
        CASE WHEN json_type(j, '$.data.' || key || '[' || pos || '][0]') = 'VARCHAR'
             THEN TRY_CAST(trim(json_extract_string(j, '$.data.' || key || '[' || pos || '][0]')) AS DECIMAL(38, 18)) END AS price,
        CASE WHEN json_type(j, '$.data.' || key || '[' || pos || '][1]') = 'VARCHAR'
             THEN TRY_CAST(trim(json_extract_string(j, '$.data.' || key || '[' || pos || '][1]')) AS DECIMAL(38, 18)) END AS qty
    FROM entries
),
last_in_frame AS (
    SELECT fid, symbol, u, t, side, price, arg_max(qty, pos) AS qty
    FROM levels
    WHERE price IS NOT NULL AND qty IS NOT NULL
    GROUP BY fid, symbol, u, t, side, price
),
updates AS (
    SELECT symbol, u, t, side, price, qty, tick_size
    FROM last_in_frame JOIN pairs USING (symbol)
    WHERE t IS NOT NULL
),
minutes AS (
    SELECT DISTINCT symbol, t - t % 60000 AS minute, tick_size FROM updates
),
started AS (
    SELECT m.*, (SELECT max(s.last_update_id) FROM book_snapshots s
                 WHERE s.symbol = m.symbol AND epoch_ms(s.taken_at) < m.minute + 60000) AS base
    FROM minutes m
),
listed AS (
    SELECT symbol, last_update_id, 'bid' AS side, unnest(bids) AS entry, generate_subscripts(bids, 1) AS pos FROM book_snapshots
    UNION ALL
    SELECT symbol, last_update_id, 'ask', unnest(asks), generate_subscripts(asks, 1) FROM book_snapshots
),
snapshot_levels AS (
    SELECT symbol, last_update_id, side, price, arg_max(qty, pos) AS qty
    FROM (SELECT *, TRY_CAST(trim(entry[1]) AS DECIMAL(38, 18)) AS price, TRY_CAST(trim(entry[2]) AS DECIMAL(38, 18)) AS qty FROM listed)
    WHERE price IS NOT NULL AND qty IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT m.symbol, m.minute, u.side, u.price, u.u, u.qty
    FROM started m JOIN updates u ON u.symbol = m.symbol AND u.t < m.minute + 60000 AND (m.base IS NULL OR u.u > m.base)
    UNION ALL
    SELECT m.symbol, m.minute, s.side, s.price, m.base, s.qty
    FROM started m JOIN snapshot_levels s ON s.symbol = m.symbol AND s.last_update_id = m.base
),
book AS (
    SELECT symbol, minute, side, price, arg_max(qty, (u, qty)) AS qty
    FROM changes
    GROUP BY symbol, minute, side, price
    HAVING arg_max(qty, (u, qty)) > 0
),
best AS (
    SELECT symbol, minute, max(price) FILTER (side = 'bid') AS best_bid, min(price) FILTER (side = 'ask') AS best_ask
    FROM book
    GROUP BY symbol, minute
),
near AS (
    SELECT symbol, minute,
        coalesce(sum(CAST(qty AS DOUBLE)) FILTER (side = 'bid' AND best_bid - price <= band), 0) AS bid_qty,
        coalesce(sum(CAST(qty AS DOUBLE)) FILTER (side = 'ask' AND price - best_ask <= band), 0) AS ask_qty
    FROM book JOIN best USING (symbol, minute)
        JOIN (SELECT symbol, 10 * CAST(CAST(tick_size AS VARCHAR) AS DECIMAL(20, 12)) AS band FROM pairs) USING (symbol)
    GROUP BY symbol, minute
)
SELECT symbol, minute, CAST(best_bid AS DOUBLE) AS best_bid, CAST(best_ask AS DOUBLE) AS best_ask,
    coalesce(bid_qty, 0) AS bid_qty, coalesce(ask_qty, 0) AS ask_qty,
    CASE WHEN bid_qty + ask_qty > 0 THEN (bid_qty - ask_qty) / (bid_qty + ask_qty) END AS imbalance
FROM minutes LEFT JOIN best USING (symbol, minute) LEFT JOIN near USING (symbol, minute)
