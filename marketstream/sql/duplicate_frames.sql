-- Raw frames that occur more than once with all columns equal.
SELECT conn_id, received_at, value, CAST(count(*) AS BIGINT) AS n_copies
FROM ws_frames
GROUP BY conn_id, received_at, value
HAVING count(*) > 1
