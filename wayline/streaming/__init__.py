"""Incremental ingestion with Structured Streaming.

Both jobs read newly arrived files once each, write every micro-batch
idempotently (a replayed batch overwrites its own output folder), record
progress in a checkpoint, and can run with ``availableNow`` to process all
available input and stop.
"""
