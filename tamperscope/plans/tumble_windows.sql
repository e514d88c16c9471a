-- 90-second tumbling window of every row.
SELECT row_key, make_timestamp(epoch_us(event_time) - epoch_us(event_time) % 90000000) AS window_start,
       make_timestamp(epoch_us(event_time) - epoch_us(event_time) % 90000000 + 90000000) AS window_end
FROM tx_archive
