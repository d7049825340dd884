-- Silent stretches longer than five seconds between consecutive distinct arrival times of a capture run.
WITH times AS (
    SELECT DISTINCT conn_id, received_at FROM ws_frames WHERE received_at IS NOT NULL
),
ordered AS (
    SELECT conn_id, received_at,
           lag(received_at) OVER (PARTITION BY conn_id ORDER BY received_at) AS prev_at
    FROM times
)
SELECT conn_id, prev_at AS gap_start, received_at AS gap_end,
       epoch_ms(received_at) - epoch_ms(prev_at) AS gap_ms
FROM ordered
WHERE prev_at IS NOT NULL AND epoch_ms(received_at) - epoch_ms(prev_at) > 5000
