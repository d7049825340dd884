-- Clean stream names from the active watchlist entries, with entry counts and listing status.
WITH w AS (
    SELECT regexp_replace(symbol, '^\s+|\s+$', '', 'g') AS sym, regexp_replace(channel, '^\s+|\s+$', '', 'g') AS ch
    FROM watchlist
    WHERE active
),
c AS (
    SELECT sym,
        CASE lower(ch) WHEN 'trade' THEN 'trade' WHEN 'ticker' THEN 'ticker' WHEN 'depth' THEN 'depth'
                       WHEN 'bookticker' THEN 'bookTicker' WHEN 'kline_1m' THEN 'kline_1m' END AS ch
    FROM w
    WHERE sym <> ''
)
SELECT lower(sym) || '@' || ch AS stream,
       CAST(count(*) AS BIGINT) AS n_entries,
       bool_or(upper(sym) IN (SELECT symbol FROM pairs)) AS listed
FROM c
WHERE ch IS NOT NULL
GROUP BY 1
