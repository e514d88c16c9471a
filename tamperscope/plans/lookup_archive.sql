-- Poisoned rows of 2025-03-10 (UTC).
SELECT * FROM tx_archive
WHERE event_time >= TIMESTAMPTZ '2025-03-10 00:00:00+00' AND event_time < TIMESTAMPTZ '2025-03-11 00:00:00+00'
  AND is_poisoned
