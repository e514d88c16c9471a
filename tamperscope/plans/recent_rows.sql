-- Rows of the 15 minutes up to 2025-03-31 00:00 UTC, both ends included.
SELECT * FROM tx_archive
WHERE event_time BETWEEN TIMESTAMPTZ '2025-03-30 23:45:00+00' AND TIMESTAMPTZ '2025-03-31 00:00:00+00'
