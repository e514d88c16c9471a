-- One window-duration observation per non-empty micro-batch run.
SELECT feed, run_id, batch_id, 'window' AS metric, trigger_at AS observed_at, add_batch_ms / 1000.0 AS seconds
FROM stream_progress WHERE num_input_rows > 0
