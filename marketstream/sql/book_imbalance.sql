-- Bid versus ask quantity within ten ticks of the top of each rebuilt book of a listed pair.
WITH frames AS (
    SELECT value, CASE WHEN json_valid(value) THEN value END AS j
    FROM ws_frames
),
depth AS (
    SELECT row_number() OVER () AS fid, j,
        CASE WHEN json_type(j, '$.data.s') = 'VARCHAR' THEN json_extract_string(j, '$.data.s') END AS symbol,
        CASE WHEN json_type(j, '$.data.u') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.data.u') AS BIGINT) END AS u
    FROM frames
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.stream') = 'VARCHAR'
      AND strpos(json_extract_string(j, '$.stream'), '@') > 0
      AND regexp_extract(json_extract_string(j, '$.stream'), '@([^@]*)$', 1) = 'depth'
),
sides AS (
    SELECT fid, symbol, u, j, 'bid' AS side, 'b' AS key FROM depth WHERE symbol IS NOT NULL AND u IS NOT NULL
    UNION ALL
    SELECT fid, symbol, u, j, 'ask' AS side, 'a' AS key FROM depth WHERE symbol IS NOT NULL AND u IS NOT NULL
),
entries AS (
    SELECT fid, symbol, u, side, key, j,
        unnest(range(CASE WHEN json_type(j, '$.data.' || key) = 'ARRAY' THEN CAST(json_array_length(j, '$.data.' || key) AS BIGINT) ELSE 0 END)) AS pos
    FROM sides
),
levels AS (
    SELECT fid, symbol, u, side, pos,
        CASE WHEN json_type(j, '$.data.' || key || '[' || pos || '][0]') = 'VARCHAR'
             THEN TRY_CAST(trim(json_extract_string(j, '$.data.' || key || '[' || pos || '][0]')) AS DECIMAL(38, 18)) END AS price,
        CASE WHEN json_type(j, '$.data.' || key || '[' || pos || '][1]') = 'VARCHAR'
             THEN TRY_CAST(trim(json_extract_string(j, '$.data.' || key || '[' || pos || '][1]')) AS DECIMAL(38, 18)) END AS qty
    FROM entries
),
last_in_frame AS (
    SELECT fid, symbol, u, side, price, arg_max(qty, pos) AS qty
    FROM levels
    WHERE price IS NOT NULL AND qty IS NOT NULL
    GROUP BY fid, symbol, u, side, price
),
ranked AS (
    SELECT symbol, side, price, qty, u,
        row_number() OVER (PARTITION BY symbol, side, price ORDER BY u DESC, qty DESC) AS rn
    FROM last_in_frame
),
book AS (
    SELECT symbol, side, CAST(price AS DOUBLE) AS price, CAST(qty AS DOUBLE) AS qty, u AS last_update_id
    FROM ranked
    WHERE rn = 1 AND qty > 0
),
listed AS (
    SELECT b.*, CAST(CAST(p.tick_size AS VARCHAR) AS DECIMAL(38, 12)) * 10 AS band,
        max(b.price) FILTER (WHERE b.side = 'bid') OVER (PARTITION BY b.symbol) AS best_bid,
        min(b.price) FILTER (WHERE b.side = 'ask') OVER (PARTITION BY b.symbol) AS best_ask
    FROM book b JOIN pairs p ON p.symbol = b.symbol
),
agg AS (
    SELECT symbol, max(best_bid) AS best_bid, max(best_ask) AS best_ask,
        sum(CASE WHEN side = 'bid' AND CAST(CAST(price AS VARCHAR) AS DECIMAL(38, 12)) >= CAST(CAST(best_bid AS VARCHAR) AS DECIMAL(38, 12)) - band THEN qty ELSE 0.0 END) AS bid_qty,
        sum(CASE WHEN side = 'ask' AND CAST(CAST(price AS VARCHAR) AS DECIMAL(38, 12)) <= CAST(CAST(best_ask AS VARCHAR) AS DECIMAL(38, 12)) + band THEN qty ELSE 0.0 END) AS ask_qty
    FROM listed
    GROUP BY symbol
)
SELECT symbol, best_bid, best_ask, bid_qty, ask_qty,
    CASE WHEN best_bid IS NOT NULL AND best_ask IS NOT NULL AND bid_qty + ask_qty > 0
         THEN (bid_qty - ask_qty) / (bid_qty + ask_qty) END AS imbalance
FROM agg
