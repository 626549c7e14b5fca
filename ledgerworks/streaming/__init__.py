"""Continuous loads and marts with Structured Streaming.

Each stream reads extract files as they arrive and merges every micro-batch
into warehouse tables through ``foreachBatch``. Merges are idempotent (a
replayed batch finds its rows already stored), and the stream's checkpoint
keeps source progress, so a stop and restart neither loses nor repeats rows.
"""
