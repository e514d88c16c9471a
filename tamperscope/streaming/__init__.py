"""Structured Streaming jobs built from the batch operators.

Sinks are idempotent per micro-batch: each batch overwrites only the
partition named by its own batch id (or the windows it touched), so a batch
replayed after a failure or restart writes the same files again instead of
adding rows. Streaming state (deduplication keys, running aggregates) lives
in the query's checkpoint, so a stopped query resumes where it stopped.
"""
