"""Structured Streaming jobs.

Each `start_*` function returns the running query, and the matching `read_*` function returns the
job's output so far. All jobs that take a `StreamConfig` resume from their checkpoint on restart,
fail on write errors, and write idempotently when a batch is redelivered.
"""
