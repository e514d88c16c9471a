"""Table readers, the transaction message codec and idempotent sinks."""
