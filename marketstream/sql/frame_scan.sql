-- Every captured frame, unchanged.
SELECT conn_id, received_at, value FROM ws_frames
